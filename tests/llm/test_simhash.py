import random
import re

import pytest
from pyspark.sql.functions import bit_count, lit, xxhash64
from xxhash import xxh64_intdigest

from quartermill.llm import queries
from quartermill.llm.components import connected_components
from quartermill.llm.hamming import link_fingerprints, build_tile_pairs
from quartermill.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def label_connected_components(edges):
    """Map each non-root node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def make_fingerprint_chains():
    """Generate chains of fingerprints whose neighbors differ by at most six bits, plus one dense cluster."""
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    fingerprints |= {
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(200)
    }
    return sorted(map(signed, fingerprints))


@pytest.mark.parametrize(
    "radius, comparisons",
    [(4, 10**6), (4, 1), (5, 0)],
    ids=["tiles", "lanes", "narrow lanes"],
)
def test_link_fingerprints_matches_brute_force_components(spark, radius, comparisons):
    fingerprints = make_fingerprint_chains()
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(
        link_fingerprints(
            fingerprints_df, radius, tile_size=32, comparisons=comparisons
        )
    )
    assert label_connected_components(edges) == label_connected_components(
        find_pairs_within_radius(dict(zip(fingerprints, fingerprints)), radius)
    )


def test_tiles_with_distant_popcounts_are_not_paired(spark):
    entries_df = spark.range(4_000).selectExpr(
        "xxhash64(id) AS fingerprint", "0 AS lane"
    )
    pairs = rows_of(
        build_tile_pairs(
            entries_df.withColumn("ones", bit_count("fingerprint")), 2, 100
        ).select("left", "right")
    )
    popcounts = [
        [[(value % 2**64).bit_count() for value in tile] for tile in pair]
        for pair in pairs
    ]
    assert (
        all(
            min(right) - max(left) <= 3 and len(left) < 150 for left, right in popcounts
        )
        and len(pairs) < 0.5 * 820
    )


def test_components_are_merged_across_tasks(strained):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[62:200]),
        (nodes[299], nodes[299]),
    ]
    edges += zip(nodes[200:240], nodes[240:280])
    components_df = connected_components(
        create_small_dataframe(strained, edges * 2, "a long, b long"), links_per_task=60
    )
    assert_rows_equal(components_df, label_connected_components(edges).items())


def test_short_text_simhash_equals_xxhash64_of_single_shingle(spark):
    docs_df = documents(spark, ["One\tÉ \r\n two"])
    assert docs_df.select(simhash("text") == xxhash64(lit("one É two"))).first()[0]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (7, long_text),
        (6, f"{long_text} more"),
        (8, "a\xa0b"),
        (8, "a\xa0b"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "rows", "place"
    )
    component_ids = [3, 3, 3, 6, 6, 8, 8, None]
    expected = [
        (doc_id, signed(fingerprint(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert_rows_equal(find_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(3,), (6,), (8,)])


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_parquet_rows(data_dir, "documents")
    }
    component_ids = label_connected_components(
        find_pairs_within_radius(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert component_ids
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
