import pytest
from pyspark.sql.functions import lit

from quartermill.sources.scratch import new_scratch_path, create_small_dataframe
from quartermill.sources.warehouse import LOAD_COLUMN, Table
from tests.compare import assert_rows_equal
from tests.feeds import failing

UNPARTITIONED_TABLE = Table("plain", "it's a \\ comment", {"quality": "gold"})
PARTITIONED_TABLE = Table("by_year", "partitioned", partition_by="year")


def make_years_df(spark, *rows):
    return create_small_dataframe(spark, rows, "name string, year int")


def test_replace_preserves_table_metadata_and_previous_snapshot(spark, warehouse):
    original_df = warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(5, 6))
    assert_rows_equal(spark.sql(f"SELECT * FROM {warehouse.schema}.plain"), [(5,)])
    assert_rows_equal(original_df, [(0,), (1,)])
    assert (
        warehouse.comment(UNPARTITIONED_TABLE),
        warehouse.properties(UNPARTITIONED_TABLE),
    ) == (UNPARTITIONED_TABLE.comment, UNPARTITIONED_TABLE.properties)
    (superseded_dir,) = warehouse.superseded(UNPARTITIONED_TABLE)
    assert_rows_equal(spark.read.parquet(superseded_dir), [(0,), (1,)])


def test_failed_write_is_not_visible_to_readers(spark, warehouse, reopen):
    with pytest.raises(Exception, match="made-up crash"):
        warehouse.replace(UNPARTITIONED_TABLE, failing(spark.range(100), "id = 99"))
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_TABLE)
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(Exception, match="made-up crash"):
        warehouse.replace(UNPARTITIONED_TABLE, failing(spark.range(100), "id = 99"))
    assert_rows_equal(warehouse.read(UNPARTITIONED_TABLE), [(0,)])
    assert_rows_equal(reopen().read(UNPARTITIONED_TABLE), [(0,)])


def test_superseded_excludes_active_table_directory(spark, warehouse, monkeypatch):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    monkeypatch.setattr(warehouse, "_switch_table", lambda *_: None)
    assert_rows_equal(warehouse.replace(UNPARTITIONED_TABLE, spark.range(5)), [(0,)])
    assert warehouse.superseded(UNPARTITIONED_TABLE) == []


def test_replace_allows_schema_changes(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    assert_rows_equal(
        warehouse.replace(
            UNPARTITIONED_TABLE, spark.range(1).select(lit("a").alias("id"))
        ),
        [("a",)],
    )
    assert warehouse.comment(UNPARTITIONED_TABLE) == UNPARTITIONED_TABLE.comment


def test_adding_columns_preserves_properties_without_recreating_table(
    spark, warehouse, monkeypatch
):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    warehouse.set_properties(UNPARTITIONED_TABLE, {"team": "statistics"})
    monkeypatch.setattr(warehouse, "_create", None)
    assert_rows_equal(
        warehouse.replace(
            UNPARTITIONED_TABLE, spark.range(1).withColumn("note", lit("a"))
        ),
        [(0, "a")],
    )
    assert warehouse.properties(UNPARTITIONED_TABLE)["team"] == "statistics"


def test_replace_refuses_to_overwrite_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.name_of(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="managed"):
        warehouse.replace(UNPARTITIONED_TABLE, make_years_df(spark))
    assert_rows_equal(spark.table(warehouse.name_of(UNPARTITIONED_TABLE)), [(0,)])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    original_files = set(
        warehouse.replace(
            PARTITIONED_TABLE, make_years_df(spark, ("a", -1), ("b", 2))
        ).inputFiles()
    )
    merged_df = warehouse.upsert(
        PARTITIONED_TABLE, make_years_df(spark, ("c", 2), ("d", 3)), ["name"]
    )
    assert_rows_equal(merged_df, [("a", -1), ("b", 2), ("c", 2), ("d", 3)])
    assert [
        "year=-1" in path
        for path in original_files.intersection(merged_df.inputFiles())
    ] == [True]


def test_partitions_are_recovered_without_metastore(spark, warehouse, reopen):
    warehouse.replace(
        PARTITIONED_TABLE, make_years_df(spark, ("a", 1), ("b", 2), ("c", 3))
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_years_df(spark, ("obsolete", 2))
    )
    warehouse.replace_partitions(PARTITIONED_TABLE, make_years_df(spark, ("B", 2)))
    warehouse.replace_partitions(PARTITIONED_TABLE, make_years_df(spark), clear=[3, 4])
    warehouse.append(
        PARTITIONED_TABLE, make_years_df(spark, ("e", 2), ("f", 5)), "monday"
    )
    expected = [("a", 1), ("B", 2), ("e", 2), ("f", 5)]
    assert_rows_equal(warehouse.read(PARTITIONED_TABLE).drop(LOAD_COLUMN), expected)
    assert_rows_equal(reopen().read(PARTITIONED_TABLE).drop(LOAD_COLUMN), expected)
    (superseded_dir,) = warehouse.superseded(PARTITIONED_TABLE)
    assert_rows_equal(spark.read.parquet(superseded_dir), [("obsolete", 2)])


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_append_matches_columns_by_name_and_retry_overwrites_same_load(
    spark, warehouse, reopen, table
):
    warehouse.append(table, make_years_df(spark, ("a", 1)), "monday")
    warehouse.append(
        table,
        make_years_df(spark, ("first attempt", 1), ("first attempt", 3)),
        "tuesday",
    )
    for _ in range(2):
        warehouse.append(
            table,
            create_small_dataframe(spark, [(2, "x")], "year int, note string"),
            "tuesday",
        )
    for warehouse_instance in (warehouse, reopen()):
        assert_rows_equal(
            warehouse_instance.read(table).select("name", "year", "note"),
            [("a", 1, None), (None, 2, "x")],
        )


def test_append_to_dropped_partition_does_not_restore_deleted_rows(
    spark, warehouse, reopen
):
    warehouse.replace(PARTITIONED_TABLE, make_years_df(spark, ("a", 1), ("dropped", 2)))
    warehouse.replace_partitions(PARTITIONED_TABLE, make_years_df(spark), clear=[2])
    warehouse.append(PARTITIONED_TABLE, make_years_df(spark, ("b", 2)), "monday")
    for warehouse_instance in (warehouse, reopen()):
        assert_rows_equal(
            warehouse_instance.read(PARTITIONED_TABLE).drop(LOAD_COLUMN),
            [("a", 1), ("b", 2)],
        )


def test_scratch_paths_are_unique_and_under_checkpoint_directory(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_superseded_excludes_active_partition_directory_when_switch_is_skipped(
    spark, warehouse, monkeypatch
):
    assert warehouse.superseded(PARTITIONED_TABLE) == []
    warehouse.replace(PARTITIONED_TABLE, make_years_df(spark, ("oldest", 1)))
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_years_df(spark, ("current", 1))
    )
    monkeypatch.setattr(warehouse, "_switch_partitions", lambda *_: None)
    assert_rows_equal(
        warehouse.replace_partitions(
            PARTITIONED_TABLE, make_years_df(spark, ("unseen", 1))
        ),
        [("current", 1)],
    )
    (superseded_dir,) = warehouse.superseded(PARTITIONED_TABLE)
    assert_rows_equal(spark.read.parquet(superseded_dir), [("oldest", 1)])
