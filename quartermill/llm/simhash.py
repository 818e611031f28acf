"""Near-duplicate detection with SimHash: links documents whose fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before comparison, and document text is never shuffled.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from quartermill.llm.columns import null_to_empty
from quartermill.llm.components import connected_components
from quartermill.llm.hamming import link_fingerprints
from quartermill.llm.survivors import select_retained_docs
from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import stage

_SEED = 42


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Text is split on ASCII whitespace and only ASCII letters are lowercased. Text with fewer than ``shingle``
    words forms a single shingle; null text or text with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(content.as_py(), shingle) for content in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(null_to_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are linked if their fingerprints are within Hamming distance ``radius``. ``component_id`` is the
    minimum ``doc_id`` in the row's connected component. Null and empty texts are linked like any other, and
    duplicate rows get identical results. Rows with a null id are linked too; ``component_id`` is null if every
    id in the component is null.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash("text", shingle).alias("fingerprint")),
        "fingerprints",
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_fingerprints = stage(distinct_fingerprints, "distinct")
    roots = connected_components(link_fingerprints(distinct_fingerprints, radius)).toDF(
        "fingerprint", "root"
    )

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")
    )
    components = stage(components.where(col("rows") > 1).drop("rows"), "groups")
    leaves = skew_join(roots, components, ["root"]).drop("root")
    members = stage(
        leaves.unionByName(components.withColumnRenamed("root", "fingerprint")),
        "members",
    )
    labelled = skew_join(fingerprints, members, ["fingerprint"])
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, unchanged.

    See ``select_retained_docs`` for how null and duplicate ids are handled.
    """
    return select_retained_docs(
        docs,
        find_near_duplicates(docs, shingle, radius),
        col("doc_id") == col("component_id"),
    )


def _compute_fingerprint(content: bytes, shingle: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
