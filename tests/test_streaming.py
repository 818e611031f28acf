"""Tests that streaming results match batch results despite out-of-order input, a crash and catalog loss."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from quartermill.functions.quarters import PERIODS
from quartermill.plans.analytics.queries import read_catalog_and_population
from quartermill.sources.inputs import stream_input
from quartermill.sources.landing import LandingFolder
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming import answers, loads, monitors, queries
from tests import feeds
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import make_data_file, document, put, response, row

JOBS = {
    queries.stream_silver_series: (
        "series_rows",
        loads.start_cleaning,
        loads.CLEAN_ROWS,
    ),
    queries.stream_series_population: (
        "series_rows",
        loads.start_enrichment,
        loads.ENRICHED,
    ),
    queries.stream_best_year: (
        "series_rows",
        answers.start_best_years,
        answers.BEST_YEAR,
    ),
    queries.stream_range_stats: (
        "population_rows",
        answers.start_range_stats,
        answers.RANGE_STATS,
    ),
    queries.stream_revision_alerts: (
        "series_rows",
        monitors.start_revision_alerts,
        monitors.ALERTS,
    ),
    queries.stream_quality_windows: (
        "series_rows",
        monitors.start_daily_quality,
        monitors.DAILY_QUALITY,
    ),
    queries.stream_api_changes: (
        "api_responses",
        monitors.start_change_log,
        monitors.CHANGE_LOG,
    ),
}


class CrashingWarehouse(Warehouse):
    """Warehouse that raises right after writing the ``fatal`` table, before the stream commits the micro-batch."""

    def __init__(self, spark, root, fatal=None):
        super().__init__(spark, f"test_{uuid4().hex}", str(root))
        self.fatal = fatal

    def replace(self, table, df):
        return self._survive(table, super().replace(table, df))

    def replace_partitions(self, table, df, clear=()):
        return self._survive(table, super().replace_partitions(table, df, clear))

    def _survive(self, table, write_result):
        if table == self.fatal:
            raise InterruptedError("made-up crash")
        return write_result


def feed_in_parts(spark, data_dir, folder, job):
    source, start_query, table = JOBS[job]
    rows = pq.read_table(Path(data_dir, f"{source}.parquet")).to_pylist()
    random.Random(0).shuffle(rows)
    static_dfs = (
        read_catalog_and_population(spark, data_dir)
        if start_query is loads.start_enrichment
        else ()
    )

    def run_stream(fatal=None):
        warehouse = CrashingWarehouse(spark, folder / "tables", fatal)
        start_query(
            warehouse, stream_input(spark, str(folder), source), *static_dfs
        ).awaitTermination()
        return warehouse.read(table)

    feeds.write_part_file(folder, source, rows[0::3])
    run_stream()
    feeds.write_part_file(folder, source, rows[1::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(fatal=getattr(table, "changes", table))
    feeds.write_part_file(folder, source, rows[2::3])
    run_stream()
    feeds.write_part_file(folder, source, [])
    return run_stream()


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                feed_in_parts, spark, data_dir, tmp_path_factory.mktemp("stream"), job
            )
            for job in JOBS
        }


def test_landed_files_are_loaded_exactly_once(spark, folder, tmp_path):
    landing = LandingFolder(spark, str(folder), split_bytes=100)

    def run_stream(fatal=None):
        warehouse = CrashingWarehouse(spark, tmp_path / "tables", fatal)
        loads.start_file_load(warehouse, landing).awaitTermination()
        return warehouse

    assert_rows_equal(loads.get_file_states(run_stream(), landing), [])
    put(
        folder,
        {
            "pr.data.large": make_data_file(*["A\t2013\tQ01\t1"] * 9),
            "pr.data.empty": b"",
            "pr.notes": "text",
        },
    )
    run_stream()
    wide_file = make_data_file(
        "C\t2013\tQ01\tx", header="series_id\tyear\tperiod\tnote"
    )
    put(folder, {"pr.data.cut": make_data_file("B\t2013"), "pr.data.wide": wide_file})
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(fatal=loads.RAW_ROWS)
    put(folder, {"pr.data.later?v=[2]": make_data_file(*["D\t2013\tQ01\t1"] * 8)})
    warehouse = run_stream()

    row_counts = {"large": 9, "empty": 0, "wide": 1, "later?v=[2]": 8}
    expected_loaded = [
        (f"pr.data.{name}", "loaded", count) for name, count in row_counts.items()
    ]
    assert_rows_equal(
        loads.get_file_states(warehouse, landing),
        [*expected_loaded, ("pr.data.cut", "refused", 0)],
    )
    raw_df = warehouse.read(loads.RAW_ROWS).select("series_id", "note")
    assert_rows_equal(raw_df, [("A", None)] * 9 + [("C", "x")] + [("D", None)] * 8)


def test_wide_file_does_not_fail_stream_or_change_session_config(
    spark, warehouse, folder
):
    original_conf = spark.conf.getAll
    landing = LandingFolder(spark, str(folder))
    columns = [f"c{i}" for i in range(5_000)]
    wide_file = make_data_file(
        "\t".join(["W\t2013\tQ01", *columns]),
        header="\t".join(["series_id\tyear\tperiod", *columns]),
    )
    put(
        folder,
        {"pr.data.wide": wide_file, "pr.data.0": make_data_file("A\t2013\tQ01\t1")},
    )
    loads.start_file_load(warehouse, landing).awaitTermination()
    put(folder, {"pr.data.later": make_data_file("B\t2013\tQ01\t1")})
    loads.start_file_load(warehouse, landing).awaitTermination()
    assert_rows_equal(
        warehouse.read(loads.RAW_ROWS).select("series_id", "c4999"),
        [("A", None), ("B", None), ("W", "c4999")],
    )
    assert spark.conf.getAll == original_conf


def test_late_rows_can_retract_alert_and_change_best_year(spark, warehouse, tmp_path):
    def process_batch(*rows):
        feeds.write_part_file(tmp_path, "series_rows", list(rows))
        stream_df = stream_input(spark, str(tmp_path), "series_rows")
        for query in [
            monitors.start_revision_alerts(warehouse, stream_df),
            answers.start_best_years(warehouse, stream_df),
        ]:
            query.awaitTermination()
        return rows_of(warehouse.read(monitors.ALERTS).select("revision")), rows_of(
            warehouse.read(answers.BEST_YEAR)
        )

    initial_rows = (
        row("A", 2009, "Q01", 1),
        row("A", 2020, "Q01", 7, "2024-02-01"),
        row("A", 2020, "Q01", -4, "2024-03-01"),
    )
    assert process_batch(*initial_rows) == ([(-11.0,)], [("A", 2020, 3.0)])
    assert process_batch(row("A", 2020, "Q01", -4, "2024-01-01", "2025-01-01")) == (
        [],
        [("A", 2009, 1.0)],
    )


def test_revision_alerts_keep_one_state_row_per_series_year(spark, warehouse, tmp_path):
    rows = [
        row("A", year, period, value)
        for year in (2020, 2021)
        for period in PERIODS
        for value in (1, 2)
    ]
    feeds.write_part_file(tmp_path, "series_rows", rows)
    query = monitors.start_revision_alerts(
        warehouse, stream_input(spark, str(tmp_path), "series_rows")
    )
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 2
    )
    alerts_df = warehouse.read(monitors.ALERTS).select("year", "period", "revision")
    assert_rows_equal(
        alerts_df, [(year, period, 1.0) for year in (2020, 2021) for period in PERIODS]
    )


def test_alerts_are_tracked_per_period_including_nonstandard_codes(
    spark, warehouse, tmp_path
):
    # The malformed keys and values are synthetic.
    keys = [
        ("A", 2020, period) for period in ("Q01", "Q02", "Q05", "q01", "M13", "", None)
    ]
    keys += [(None, 2020, "Q01"), ("A", None, "Q01")]
    initial_rows = [
        row(*key, i + delta) for delta in (0, 10) for i, key in enumerate(keys)
    ] * 2
    revised_values = {"Q01": "n/a", "Q02": "1.0", "Q03": 9, "Q05": None, "M13": 20}
    for rows in (
        initial_rows,
        [
            row("A", 2020, period, value, "2024-06-01")
            for period, value in revised_values.items()
        ],
        [],
    ):
        feeds.write_part_file(tmp_path, "series_rows", rows)
        monitors.start_revision_alerts(
            warehouse, stream_input(spark, str(tmp_path), "series_rows")
        ).awaitTermination()
    january = feeds.parse_timestamp("2024-01-01")
    june = feeds.parse_timestamp("2024-06-01")
    expected = [
        ("A", 2020, "Q01", 0.0, 10.0, 10.0, january),
        ("A", 2020, "Q05", 2.0, 12.0, 10.0, january),
        ("A", 2020, "q01", 3.0, 13.0, 10.0, january),
        ("A", 2020, "M13", 4.0, 20.0, 16.0, june),
        ("A", 2020, "", 5.0, 15.0, 10.0, january),
    ]
    assert_rows_equal(warehouse.read(monitors.ALERTS), expected)


def test_range_stats_are_exact_after_extreme_value_is_revised(
    spark, warehouse, tmp_path
):
    initial_rows = [
        feeds.make_population_record("A", "2013", 2**63 - 1),
        feeds.make_population_record("A", "2014", 2),
        feeds.make_population_record("B", "2013", -3),
    ]
    for rows in (
        initial_rows,
        [
            feeds.make_population_record("A", "2013", 7, "2025-02-01"),
            feeds.make_population_record("A", "2014", 9, "2024-01-01"),
        ],
    ):
        feeds.write_part_file(tmp_path, "population_rows", rows)
        answers.start_range_stats(
            warehouse, stream_input(spark, str(tmp_path), "population_rows")
        ).awaitTermination()
    assert_rows_equal(warehouse.read(answers.RANGE_STATS), [(3, 2.0, 5.0)])


def test_late_response_can_reclassify_duplicate_as_change(spark, warehouse, tmp_path):
    old_body = document(("2013", 1))
    new_body = document(("2013", 2))
    feeds.write_part_file(
        tmp_path,
        "api_responses",
        [response(1, old_body, "2025-01-01"), response(3, old_body, "2025-03-01")],
    )
    responses_df = stream_input(spark, str(tmp_path), "api_responses")
    query = monitors.start_change_log(warehouse, responses_df, every="1 second")
    try:
        query.processAllAvailable()
        assert_rows_equal(
            warehouse.read(monitors.CHANGE_LOG).select("version_no", "response_id"),
            [(1, 1)],
        )
        feeds.write_part_file(
            tmp_path, "api_responses", [response(9, new_body, "2025-02-01")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.read(monitors.CHANGE_LOG).select("version_no", "response_id"),
        [(1, 1), (2, 9), (3, 3)],
    )
