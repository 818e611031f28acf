"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quartermill.functions.times import spans
from quartermill.operators.relational import latest
from quartermill.plans.analytics import queries as analytics
from quartermill.plans.forecasting.projection import backtest
from quartermill.plans.ingest import queries as ingest
from quartermill.plans.layers import gold
from quartermill.plans.layers import queries as layers
from quartermill.plans.quality import observations
from quartermill.plans.quality import queries as quality
from quartermill.plans.revisions import current, history
from quartermill.plans.revisions import queries as revisions
from quartermill.plans.upkeep import clustering
from quartermill.sources import batches
from quartermill.sources.scratch import stage
from tests.compare import rows_of
from tests.feeds import put, row, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_cleaning_avoids_shuffle_and_parses_each_number_once(spark, data_dir, plan_of):
    plan = plan_of(layers.clean_series(spark, data_dir))
    assert not find_plan_nodes(plan, "Exchange") and "Python" not in plan
    assert plan.count("RLIKE") == 2


def test_arrival_time_filter_is_pushed_down(spark, data_dir, plan_of):
    batch_df = layers.clean_series(spark, data_dir).where(
        spans("arrived_at", ["2024-01-01", "2025-01-01"])[1]
    )
    (scan,) = find_plan_nodes(plan_of(batch_df), "Scan parquet")
    assert "GreaterThanOrEqual(arrived_at" in scan and "LessThan(arrived_at" in scan


def test_best_years_prunes_columns_and_reduces_before_each_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(gold.compute_best_years(layers.clean_series(spark, data_dir)))
    assert (
        "ReadSchema: struct<series_id:string,year:string,period:string,value:string>"
        in plan
    )
    assert "partial_sum" in plan and any(
        "Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_latest_applies_window_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        latest(
            layers.clean_series(spark, data_dir), current.KEY, current.PUBLICATION_ORDER
        )
    )
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


def test_diff_by_content_does_not_shuffle_content(strained, data_dir, plan_of):
    exchanges = find_plan_nodes(
        plan_of(ingest.diff_by_content(strained, data_dir)), "Exchange"
    )
    assert exchanges and not any("content" in node for node in exchanges)


def test_observations_skip_shuffle_for_small_dimensions_and_shuffle_once_for_large(
    spark, strained, data_dir, plan_of
):
    def find_observation_shuffles(session):
        exchanges = find_plan_nodes(
            plan_of(analytics.all_series_population(session, data_dir)), "Exchange"
        )
        return [node for node in exchanges if "productivity_value" in node]

    assert find_observation_shuffles(spark) == []
    (shuffle,) = find_observation_shuffles(strained)
    assert "_salt" in shuffle


@pytest.mark.parametrize(
    "job",
    [
        analytics.top_series_per_year,
        analytics.best_year_population,
        analytics.sector_year_summary,
        ingest.file_inventory,
        ingest.json_normalize,
        quality.audit_sample,
        quality.distribution_shift,
        quality.referential_integrity,
        quality.repeated_keys,
    ],
)
def test_jobs_do_not_force_single_partition_or_broadcast(
    strained, data_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|BatchEvalPython",
        plan_of(job(strained, data_dir)),
    )


def test_repeated_keys_uses_one_shuffle_of_narrow_rows_without_expand(
    spark, data_dir, plan_of
):
    plan = plan_of(quality.repeated_keys(spark, data_dir))
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert (
        "Input [5]" in shuffle
        and not find_plan_nodes(plan, "Expand")
        and len(find_plan_nodes(plan, "Scan parquet")) == 1
    )


def test_duplicates_of_skewed_series_are_not_sorted_in_one_task(strained, monkeypatch):
    repeats_in_one_shuffle = observations._repeats_in_one_shuffle
    sorted_series = []

    def capture_series_ids(valid_df):
        sorted_series.extend(rows_of(valid_df.select("series_id")))
        return repeats_in_one_shuffle(valid_df)

    monkeypatch.setattr(observations, "_repeats_in_one_shuffle", capture_series_ids)
    rows = [row("A", 2020, "Q01", i % 7, delivery=i // 2) for i in range(1_000)]
    valid_df = current.usable_rows(
        table(strained, "series_rows", rows + [row("B", 2020, "Q01", 1)] * 2)
    )
    actual = sorted(rows_of(observations.repeated_keys(valid_df)))
    assert actual == [
        ("A", 2020, "Q01", 1_000, 500, 7, 0.0, 6.0),
        ("B", 2020, "Q01", 2, 1, 1, 1.0, 1.0),
    ]
    assert sorted_series == [("B",), ("B",)]


def test_sliced_window_broadcasts_summaries_not_rows(spark, data_dir, plan_of):
    plan = plan_of(ingest.file_inventory(spark, data_dir))
    assert "LeftOuter BuildRight" in plan and "BuildLeft" not in plan


def test_version_history_spreads_hot_key_across_partitions(strained):
    rows = [row("A", 2020, "Q01", i % 2) for i in range(1_000)]
    versions_df = history.build_version_history(
        current.usable_rows(table(strained, "series_rows", rows))
    )
    version_numbers, partition_ids = zip(
        *rows_of(versions_df.select("version_no", spark_partition_id()))
    )
    assert (
        sorted(version_numbers) == list(range(1, 1_001)) and len(set(partition_ids)) > 1
    )


@pytest.mark.parametrize("through_sql", [False, True], ids=["DataFrames", "SQL"])
def test_single_area_join_uses_broadcast_regardless_of_population_table_size(
    spark, data_dir, plan_of, through_sql
):
    session = spark.newSession()
    input_dir = str(Path(data_dir).with_name("sf0.1"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    clean_dfs = layers.clean_series(session, input_dir), layers.clean_population(
        session, input_dir
    )
    if through_sql:
        plan = plan_of(layers.sql_series_population(session, input_dir))
    else:
        plan = plan_of(
            gold.join_series_population(*clean_dfs, "PRS900000002", "Q01", "XX")
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_version_history_parses_input_once(strained, plan_of):
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = table(
        strained, "series_rows", [row("A", 2020, "Q01", i % 2) for i in range(100)]
    )
    versions_df = history.build_version_history(
        current.usable_rows(raw_df.mapInArrow(count_rows, raw_df.schema))
    )
    assert len(find_plan_nodes(plan_of(versions_df), "Scan parquet")) <= 5
    assert (len(rows_of(versions_df)), rows_read.value) == (100, 100)


def test_file_listing_is_distributed_across_tasks(landing, folder):
    put(folder, {f"file {i}": "" for i in range(400)})
    files_per_task = [
        count
        for _, count in rows_of(
            landing.manifest().groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(files_per_task) == 400 and max(files_per_task) < 300


def test_file_key_ranges_aggregates_keys_and_hashes_paths_before_sort(spark, plan_of):
    staged_df = stage(
        spark.range(100, numPartitions=2).selectExpr("id div 10 AS key"), "test"
    )
    ranges_df = clustering.get_file_key_ranges(staged_df, ["key"])
    plan_before_sort = re.split(r"\(\d+\) Sort\b", plan_of(ranges_df))[0]
    assert (
        find_plan_nodes(plan_before_sort, "HashAggregate")
        and "xxhash64" in plan_before_sort
    )
    assert sorted(rows_of(ranges_df)) == [(1, 0, 4, 50), (2, 5, 9, 50)]


def test_backtest_materializes_and_reads_only_models(spark):
    # Synthetic linear series, with more in a single task than are prepared in one batch.
    columns = (
        "string(id div 40) series_id",
        "'1' duration_code",
        "true is_adjusted",
        "int(8000 + id % 40) quarter",
    )
    scores_df = backtest(
        spark.range(200 * 40, numPartitions=1).selectExpr(*columns, "double(id) value")
    )
    assert all("quartermill-models-" in path for path in scores_df.inputFiles())
    actual_df = scores_df.select(
        "horizon", "forecast_count", F.round("mean_error", 6), "naive_error"
    )
    assert sorted(rows_of(actual_df)) == [
        (horizon, 800, 0, horizon) for horizon in range(1, 5)
    ]


@pytest.mark.parametrize("keys_in_filter", [0, 100])
def test_update_best_years_sorts_and_shuffles_stored_quarters_once(
    spark, warehouse, plan_of, monkeypatch, keys_in_filter
):
    leading_years, plans = gold.leading_years, []

    def capture_plan(totals):
        plans.append(plan_of(totals))
        return leading_years(totals)

    monkeypatch.setattr(gold, "leading_years", capture_plan)
    monkeypatch.setattr(batches, "_KEYS_IN_FILTER", keys_in_filter)
    rows = [
        row("A", 2020, "Q01", 2),
        row("A", 2020, "Q02", 2),
        row("A", 2021, "Q01", 3),
        row("A", 2021, "Q05", 9),
    ]
    current.update_best_years(
        warehouse, current.usable_rows(table(spark, "series_rows", rows)), 1
    )
    assert rows_of(warehouse.read(current.BEST_YEAR)) == [("A", 2020, 4.0, 1)]
    (plan,) = plans
    assert (
        len(find_plan_nodes(plan, "Exchange"))
        == len(find_plan_nodes(plan, "Sort"))
        == 1
    )
    assert any("In(period" in scan for scan in find_plan_nodes(plan, "Scan parquet"))


@pytest.mark.parametrize(
    ("keys_in_filter", "restriction"), [(0, "LeftSemi"), (100, "EqualTo(series_id,A)")]
)
def test_series_lookup_runs_only_after_first_batch(
    spark, warehouse, plan_of, monkeypatch, keys_in_filter, restriction
):
    leading_years, plans = gold.leading_years, []

    def capture_plan(totals):
        plans.append(plan_of(totals))
        return leading_years(totals)

    monkeypatch.setattr(gold, "leading_years", capture_plan)
    monkeypatch.setattr(batches, "_KEYS_IN_FILTER", keys_in_filter)
    for batch_no in (1, 2):
        batch_df = table(spark, "series_rows", [row("A", 2020, f"Q0{batch_no}", 2)])
        current.update_best_years(warehouse, current.usable_rows(batch_df), batch_no)
    assert rows_of(warehouse.read(current.BEST_YEAR)) == [("A", 2020, 4.0, 2)]
    assert (
        [restriction in plan for plan in plans]
        == ["published_at" in plan for plan in plans]
        == [False, True]
    )
    assert list(map(sorts_and_shuffles, plans)) == [["Exchange", "Sort"]] * 2


def sorts_and_shuffles(plan):
    """Return the names of the plan's Sort and Exchange nodes in execution order."""
    return re.findall(r"^\(\d+\) (Sort|Exchange)\b", plan, re.MULTILINE)


def test_merge_sorts_only_after_shuffle_and_pushes_down_key_filter(
    spark, data_dir, plan_of
):
    merged_df = revisions.merge_revisions(spark, data_dir)
    assert sorts_and_shuffles(plan_of(merged_df)) == ["Exchange", "Sort"]
    (scan,) = find_plan_nodes(
        plan_of(merged_df.where("series_id = 'A'")), "Scan parquet"
    )
    assert "EqualTo(series_id,A)" in scan


def test_compaction_sorts_merged_rows_only_after_shuffle(
    spark, warehouse, plan_of, monkeypatch
):
    for value, published_at in enumerate(["2024-02-01", "2024-01-01", "2023-01-01"]):
        batch_df = table(
            spark, "series_rows", [row("A", 2020, "Q01", value, published_at)]
        )
        current.merge_deliveries(warehouse, current.usable_rows(batch_df))
    replace_partitions = warehouse.replace_partitions
    plans = []

    def capture_plan(changes_table, df, clear):
        plans.append(plan_of(df))
        return replace_partitions(changes_table, df, clear)

    monkeypatch.setattr(warehouse, "replace_partitions", capture_plan)
    current.CURRENT.changes.compact(warehouse)
    assert list(map(sorts_and_shuffles, plans)) == [["Exchange", "Sort"]]
    assert rows_of(warehouse.read(current.CURRENT).select("value")) == [(0.0,)]
