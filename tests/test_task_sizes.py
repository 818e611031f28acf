"""Tests that the data held per task stays bounded as the input grows. All rows and files are synthetic."""

import math
import random
import time
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from quartermill.crosscheck import build_duckdb_sql
from quartermill.operators import skew
from quartermill.plans.analytics import queries as analytics
from quartermill.plans.ingest import queries as ingest
from quartermill.plans.models import queries as models
from quartermill.plans.quality import queries as quality
from quartermill.plans.revisions import current
from quartermill.plans.revisions import queries as revisions
from quartermill.plans.upkeep import queries as upkeep
from quartermill.session import SIZE_TASKS_SETTING, tune_task_size
from quartermill.sources import landing as landing_module
from quartermill.sources.inputs import read_in_small_tasks
from quartermill.sources.landing import LandingFolder
from quartermill.streaming import loads
from quartermill.streaming import queries as streaming
from tests.compare import assert_matches_sql, rows_of
from tests.feeds import (
    write_part_file,
    make_arrow_table,
    parse_timestamp,
    make_data_file,
    make_population_record,
    put,
    row,
)

NUM_PARTITIONS = 6


@pytest.fixture
def roomy(spark):
    """Return a session that runs each stage of these jobs in a single task unless it is tuned."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write series rows to 3 MB files, padded with an unused column of random bytes to simulate a large input."""
    folder = tmp_path_factory.mktemp("bulky")
    (folder / "series_rows.parquet").mkdir()
    for part in range(NUM_PARTITIONS):
        rows = [
            row("A", 2018 + part, "Q01", part, delivery=part),
            row("A", 2024, "Q01", part, delivery=part),
        ]
        padded_table = make_arrow_table("series_rows", rows).append_column(
            "noise", pa.array([random.randbytes(3 * 2**20), None])
        )
        pq.write_table(
            padded_table, folder / "series_rows.parquet" / f"part-{part}.parquet"
        )
    write_part_file(folder, "series_catalog", [{"series_id": "A", "area_code": "XX"}])
    write_part_file(
        folder,
        "population_rows",
        [make_population_record("XX", str(year), year) for year in range(2018, 2025)],
    )
    return str(folder)


def run_marker_stage(sc):
    """Run a trivial stage and return its ID, which marks the current point in the stage sequence."""
    job_group = uuid4().hex
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    sc.parallelize([0], 1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    while not (job_ids := tracker.getJobIdsForGroup(job_group)):
        time.sleep(0.05)
    return tracker.getJobInfo(job_ids[0]).stageIds[0]


@pytest.mark.parametrize(
    "job",
    [
        quality.audit_sample,
        quality.repeated_keys,
        streaming.stream_silver_series,
        models.revision_risk_model,
        analytics.series_population_correlation,
        quality.annual_average_check,
        revisions.years_won_by_repeats,
        revisions.incremental_best_year,
        revisions.merge_revisions,
        streaming.stream_revision_alerts,
        upkeep.archive_cold_years,
        upkeep.replace_recent_years,
    ],
)
def test_task_count_scales_with_input_without_changing_result(roomy, bulky_dir, job):
    sc = roomy.sparkContext
    first_stage_id = run_marker_stage(sc)
    result_df = job(roomy, bulky_dir)
    if sql := build_duckdb_sql(job):
        assert_matches_sql(result_df, bulky_dir, sql)
    else:
        assert rows_of(result_df)
    stages = filter(
        None,
        map(
            sc.statusTracker().getStageInfo, range(first_stage_id, run_marker_stage(sc))
        ),
    )
    assert max(stage.numTasks for stage in stages) >= NUM_PARTITIONS


def test_tuning_scales_shuffle_partitions_and_preserves_smaller_size_limits(roomy):
    roomy.conf.set("spark.sql.files.maxPartitionBytes", "1MB")
    roomy.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    tune_task_size(roomy, 2**30)
    assert roomy.conf.get("spark.sql.files.maxPartitionBytes") == "1MB"
    assert roomy.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        16 * 2**20
    )
    assert (
        roomy.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "256"
    )


def test_task_size_tuning_can_be_disabled(roomy):
    roomy.conf.set(SIZE_TASKS_SETTING, "false")
    original_conf = roomy.conf.getAll
    tune_task_size(roomy, 2**30)
    assert roomy.conf.getAll == original_conf


@pytest.fixture
def small_batches_only(monkeypatch):
    """Fail any task that receives more than 4 MB of files to write in a single batch."""
    write_files = landing_module._write_files

    def write_with_size_limit(path, batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from write_files(path, [batch])

    monkeypatch.setattr(landing_module, "_write_files", write_with_size_limit)


@pytest.mark.usefixtures("small_batches_only")
def test_file_writes_use_small_arrow_batches_and_preserve_session_config(roomy, folder):
    files_df = roomy.range(100, numPartitions=1).selectExpr(
        "string(id) AS name", "binary(space(100000)) AS content"
    )
    original_conf = roomy.conf.getAll
    write_results_df = LandingFolder.restore(files_df, str(folder)).write(files_df)
    assert set(rows_of(write_results_df)) == {
        (str(i), 100_000, None) for i in range(100)
    }
    assert [path.stat().st_size for path in folder.iterdir()] == [100_000] * 100
    assert roomy.conf.getAll == original_conf


@pytest.fixture
def snapshot_dir(tmp_path):
    """Write a 10 MB landing snapshot that compresses into a single input split."""
    file_record = {
        "content": make_data_file("A\t2020\tQ01\t1.5\t" + " " * 100_000),
        "landed_at": parse_timestamp("2025-01-01"),
    }
    write_part_file(
        tmp_path,
        "landed_files",
        [{"name": f"pr.data.{i}", **file_record} for i in range(100)],
    )
    return str(tmp_path)


@pytest.mark.usefixtures("small_batches_only")
def test_stream_writes_landing_files_in_small_batches(spark, snapshot_dir):
    states = rows_of(streaming.stream_bronze_files(spark, snapshot_dir))
    assert sorted(states) == sorted((f"pr.data.{i}", "loaded", 1) for i in range(100))


@pytest.mark.usefixtures("small_batches_only")
def test_inventory_writes_landing_files_in_small_batches(spark, snapshot_dir):
    assert_matches_sql(
        ingest.file_inventory(spark, snapshot_dir),
        snapshot_dir,
        build_duckdb_sql(ingest.file_inventory),
    )


def test_population_is_collected_per_area_when_size_is_underestimated(
    spark, bulky_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 100)
    result_df = analytics.series_population_correlation(spark.newSession(), bulky_dir)
    result_df.explain()
    assert "collect_list(struct(year" in capsys.readouterr().out
    assert_matches_sql(
        result_df, bulky_dir, build_duckdb_sql(analytics.series_population_correlation)
    )


def test_stream_reads_landing_files_in_small_batches(
    spark, folder, landing, warehouse, monkeypatch
):
    read_files = landing_module._read_files
    file_ids = range(10 * spark.sparkContext.defaultParallelism)

    def read_with_size_limit(path, read, batches):
        for batch in read_files(path, read, batches):
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr(landing_module, "_read_files", read_with_size_limit)
    put(
        folder,
        {
            f"pr.data.{file_id}": make_data_file("A\t2020\tQ01\t1.5\t" + " " * 2**20)
            for file_id in file_ids
        },
    )
    loads.start_file_load(warehouse, landing).awaitTermination()
    states = rows_of(loads.get_file_states(warehouse, landing))
    assert sorted(states) == sorted(
        (f"pr.data.{file_id}", "loaded", 1) for file_id in file_ids
    )


@pytest.mark.parametrize("chosen", ["256m", "512k"])
@pytest.mark.usefixtures("small_batches_only")
def test_inventory_writes_small_batches_regardless_of_configured_arrow_batch_size(
    roomy, snapshot_dir, chosen
):
    roomy.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    assert_matches_sql(
        ingest.file_inventory(roomy, snapshot_dir),
        snapshot_dir,
        build_duckdb_sql(ingest.file_inventory),
    )
    assert roomy.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == chosen


@pytest.fixture(scope="module")
def row_group_dir(tmp_path_factory):
    """Write one row group of 2.1 million rows, all but four of them duplicates of a row with a null series ID."""
    rows = [
        row("A", 2020, "Q01", 5, "2023-01-01"),
        row("A", 2021, "Q01", 2),
        row("B", 2020, "Q01", 3),
    ]
    rows += [row("A", 2020, "Q01", 1, "2025-01-01"), row(None, None, None, None)]
    arrow_table = make_arrow_table("series_rows", rows).take(
        [0, 1, *[4] * 2_100_000, 2, 3]
    )
    folder = tmp_path_factory.mktemp("row_group")
    pq.write_table(
        arrow_table, folder / "series_rows.parquet", row_group_size=len(arrow_table)
    )
    return str(folder)


@pytest.fixture
def task_rows(monkeypatch):
    """Record the number of raw input rows in each of a job's read tasks."""
    usable_rows, row_counts = current.usable_rows, []

    def capture_partition_sizes(raw_df):
        row_counts.extend(
            count for _, count in rows_of(raw_df.groupBy(spark_partition_id()).count())
        )
        return usable_rows(raw_df)

    monkeypatch.setattr(current, "usable_rows", capture_partition_sizes)
    return row_counts


def test_revision_risk_model_splits_large_row_group_across_tasks(
    roomy, row_group_dir, task_rows
):
    model_df = models.revision_risk_model(roomy, row_group_dir)
    weights = dict(
        rows_of(model_df.where("example_count = 3").select("term", "weight"))
    )
    assert weights == pytest.approx(
        {"intercept": math.log(1 / 2), "preliminary": 0, "recent": 0, "annual": 0}
    )
    assert sum(task_rows) == 2_100_004 and max(task_rows) <= 2_000_000


def test_table_is_read_in_place_when_tasks_are_small_or_tuning_is_disabled(
    roomy, bulky_dir, row_group_dir
):
    assert all(
        bulky_dir in path
        for path in read_in_small_tasks(roomy, bulky_dir, "series_rows").inputFiles()
    )
    roomy.conf.set(SIZE_TASKS_SETTING, "false")
    assert all(
        row_group_dir in path
        for path in read_in_small_tasks(
            roomy, row_group_dir, "series_rows"
        ).inputFiles()
    )


def test_incremental_best_year_splits_large_row_group_across_tasks(
    roomy, row_group_dir, task_rows
):
    best_years = rows_of(revisions.incremental_best_year(roomy, row_group_dir))
    assert sorted(best_years) == [("A", 2021, 2.0, 3), ("B", 2020, 3.0, 2)]
    assert sum(task_rows) == 2_100_004 and max(task_rows) <= 2_000_000


def test_merge_revisions_splits_large_row_group_across_tasks(
    roomy, row_group_dir, task_rows
):
    merged_rows = rows_of(
        revisions.merge_revisions(roomy, row_group_dir).select(
            "series_id", "year", "value"
        )
    )
    assert sorted(merged_rows) == [("A", 2020, 1.0), ("A", 2021, 2.0), ("B", 2020, 3.0)]
    assert sum(task_rows) == 2_100_004 and max(task_rows) <= 2_000_000


def test_shuffle_partitions_scale_with_row_count_regardless_of_compression(
    roomy, row_group_dir
):
    roomy.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    roomy.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    raw_df = read_in_small_tasks(roomy, row_group_dir, "series_rows")
    shuffled_df = raw_df.select(monotonically_increasing_id().alias("key")).repartition(
        "key"
    )
    row_counts = [
        count for _, count in rows_of(shuffled_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(row_counts) == 2_100_004 and max(row_counts) <= 1_000_000
