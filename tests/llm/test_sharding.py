import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from quartermill.llm import queries
from quartermill.llm.sharding import assign_shards, plan_ranges, write_shards
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

RECORD_SCHEMA = "name string, id long, size long"


def sharding_columns():
    return col("size"), col("name"), col("id")


def assert_contiguous_slots(sharded_pdf, num_shards):
    assert sorted(sharded_pdf["shard"].unique()) == list(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )


def test_shards_are_balanced_ranges_despite_key_skew(strained):
    rng = random.Random(0)
    names = [
        "hot" if i % 3 == 0 else f"{rng.randrange(9_000):x}é" for i in range(30_000)
    ]
    df = create_small_dataframe(
        strained,
        [(name, n, rng.choice([10, 20, 900])) for n, name in enumerate(names)],
        RECORD_SCHEMA,
    )
    sharded_pdf = (
        assign_shards(df.repartition(4), 10, *sharding_columns())
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert_contiguous_slots(sharded_pdf, 10)
    assert list(zip(sharded_pdf["name"], sharded_pdf["id"])) == sorted(
        (name, n) for n, name in enumerate(names)
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (abs(shard_sizes / shard_sizes.mean() - 1) <= 0.01).all()
    assert list(
        sharded_pdf.groupby("name")["shard"]
        .nunique()
        .loc[lambda shard_counts: shard_counts > 1]
        .index
    ) == ["hot"]
    assert_rows_equal(
        assign_shards(df.repartition(9), 10, *sharding_columns()),
        sharded_pdf.itertuples(index=False),
    )


def test_plan_ranges_limits_rows_per_range(spark):
    df = spark.range(5_000).selectExpr(
        "'one' AS name", "id", "if(id < 50, 100000, 1) AS size"
    )
    plan = plan_ranges(df, 1, *sharding_columns(), range_rows=400)
    assert df.groupBy(plan.range).count().agg(F.max("count")).first()[0] <= 400


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (None, 1, 0),
        ("", 2, 10**9),
        ("b", 3, 5),
        ("b", 3, 5),
        ("c", None, 5),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, RECORD_SCHEMA),
        "key",
        "range",
        "shard",
        "slot",
    )
    sharded_df = assign_shards(df, 5, *sharding_columns())
    assert sharded_df.columns == [
        "name",
        "id",
        "size",
        "key",
        "range",
        "row",
        "a.b",
        "shard",
        "slot",
    ]
    assignments = [(0, 0), (0, 1), (1, 0), (2, 0), (2, 1), (3, 0)]
    assert_rows_equal(
        sharded_df.select("name", "id", "size", "shard", "slot"),
        [row + assignment for row, assignment in zip(rows, assignments)],
    )
    assert assign_shards(df.limit(0), 5, *sharding_columns()).collect() == []


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    texts = [
        None,
        "",
        generate_text(0, 100_000),
        *(generate_text(seed, 50) for seed in range(100)),
    ]
    write_shards(
        queries.shard_documents(documents(spark, texts)), str(tmp_path / "shards")
    )
    files = [
        pq.ParquetFile(path).read()
        for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert len(files) == 40 and all(
        file["slot"].to_pylist() == list(range(len(file))) for file in files
    )
    assert sorted(row[:2] for file in files for row in rows_of(file)) == list(
        enumerate(texts)
    )


def test_splits_large_shard_into_bounded_files_with_contiguous_slots(spark, tmp_path):
    sharded_df = spark.range(260, numPartitions=3).selectExpr(
        "id", "int(id >= 250) AS shard", "id % 250 AS slot"
    )
    write_shards(
        sharded_df.orderBy(xxhash64("id")), str(tmp_path / "shards"), file_rows=100
    )
    files = [
        pq.ParquetFile(path).read()
        for path in sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    ]
    bounds = [(0, 100), (100, 200), (200, 250), (250, 260)]
    assert [file["id"].to_pylist() for file in files] == [
        list(range(*pair)) for pair in bounds
    ]

    write_shards(sharded_df.limit(0), str(tmp_path / "none"))
    assert not list((tmp_path / "none").glob("shard=*"))


def test_document_shards_assigns_every_document(spark, data_dir):
    sharded_pdf = queries.document_shards(spark, data_dir).toPandas()
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(sharded_pdf.iloc[:, :4].itertuples(index=False)) == sorted(expected)
    assert_contiguous_slots(sharded_pdf, 40)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        abs(shard_sizes - shard_sizes.mean()).max() <= sharded_pdf["size"].max()
        and sharded_pdf["grown_shard"].isna().all()
    )
