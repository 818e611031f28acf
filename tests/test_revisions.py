from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quartermill.plans.layers import silver
from quartermill.plans.revisions import current, history, population, queries
from tests.compare import assert_rows_equal
from tests.feeds import parse_timestamp, document, failing, response, row, table

INITIAL_ROWS = [
    row("A", 2009, "Q01", 5, "2023-01-01"),
    row("A", 2020, "Q01", 9, "2023-01-01"),
    row("B", 2020, "Q01", 1),
]
REVISED_ROWS = [
    row("A", 2020, "Q01", 2, "2024-06-01", delivery=3),
    row("B", 2020, "Q01", "n/a", "2024-06-01", delivery=3),
]
LATE_ARRIVING_ROWS = [
    row("A", 2020, "Q01", 7, "2023-06-01", "2025-01-01", delivery=2),
    row("C", 2020, "Q05", 1, delivery=2),
]


def make_valid_rows_df(spark, rows):
    return current.usable_rows(table(spark, "series_rows", rows))


@pytest.mark.parametrize("order", [(1, 2, 3, 2, 4), (4, 3, 2, 1)])
def test_update_best_years_is_idempotent_and_order_independent(spark, warehouse, order):
    for batch_no in order:
        current.update_best_years(
            warehouse,
            make_valid_rows_df(
                spark,
                [INITIAL_ROWS, REVISED_ROWS, LATE_ARRIVING_ROWS, []][batch_no - 1],
            ),
            batch_no,
        )
    current_df = warehouse.read(current.CURRENT).select("series_id", "year", "value")
    assert_rows_equal(
        current_df,
        [("A", 2009, 5.0), ("A", 2020, 2.0), ("B", 2020, 1.0), ("C", 2020, 1.0)],
    )
    assert_rows_equal(
        warehouse.read(current.BEST_YEAR), [("A", 2009, 5.0, 3), ("B", 2020, 1.0, 1)]
    )


@pytest.mark.parametrize(
    "earlier",
    [[], [[]], [[row("D", 2020, "Q01", 8)]]],
    ids=["nothing", "empty", "other series"],
)
def test_best_years_initial_load_handles_invalid_rows_regardless_of_prior_merges(
    spark, warehouse, earlier
):
    # The malformed keys and values are synthetic.
    invalid_rows = [
        row(None, 2020, "Q01", 9),
        row("A", None, "Q01", 9),
        row("A", 2021, None, 9),
        row("A", 2021, "Q01", "NaN"),
    ]
    rows = [
        row("A", 2020, "Q01", 2),
        row(" ", 2020, "Q01", 3),
        row("C", 2020, "Q05", 9),
        *invalid_rows,
    ] * 2
    for batch in earlier:
        current.merge_deliveries(warehouse, make_valid_rows_df(spark, batch))
    current.update_best_years(warehouse, make_valid_rows_df(spark, rows), 2)
    current.update_best_years(
        warehouse, make_valid_rows_df(spark, [row("C", 2019, "Q01", 1)]), 1
    )
    assert_rows_equal(
        warehouse.read(current.BEST_YEAR),
        [("A", 2020, 2.0, 2), ("", 2020, 3.0, 2), ("C", 2019, 1.0, 2)],
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    current.merge_deliveries(warehouse, make_valid_rows_df(spark, INITIAL_ROWS))
    with pytest.raises(Exception, match="made-up crash"):
        current.merge_deliveries(
            warehouse,
            failing(
                make_valid_rows_df(spark, REVISED_ROWS + LATE_ARRIVING_ROWS),
                "series_id = 'C'",
            ),
        )
    assert_rows_equal(
        warehouse.read(current.CURRENT).select("value"), [(5.0,), (9.0,), (1.0,)]
    )


def test_new_version_is_created_only_when_value_changes(spark):
    publications = [
        ("2023-01-01", "1.5"),
        ("2023-02-01", "1.50"),
        ("2023-03-01", "2"),
        ("2023-03-01", "1.5"),
    ]
    rows = [
        row("A", 2020, "Q01", value, published_at)
        for published_at, value in publications
    ]
    january = parse_timestamp("2023-01-01")
    march = parse_timestamp("2023-03-01")
    assert_rows_equal(
        history.build_version_history(make_valid_rows_df(spark, rows[::-1] * 2)).drop(
            *current.KEY
        ),
        [(1, 1.5, january, march), (2, 2.0, march, march), (3, 1.5, march, None)],
    )


def test_population_merge_is_idempotent_and_order_independent(spark, warehouse, reopen):
    older_batch = [
        response(9, document(("2013", 10), ("2014", 20), ("2015", 30)), "2025-01-01")
    ]
    partially_valid_body = document(
        (2013, " 8 "), ("2013", 7), ("2014", None), ("2016Q1", 1), ("2017", 1.0)
    )
    newer_batch = [response(1, partially_valid_body, "2025-08-01")]
    for batch in (newer_batch, older_batch, newer_batch):
        population.merge_responses(warehouse, table(spark, "api_responses", batch))
    expected = [("XX", 2013, 8, 1, 3), ("XX", 2014, 20, 9, 1), ("XX", 2015, 30, 9, 1)]
    assert_rows_equal(spark.table(warehouse.name_of(population.CURRENT)), expected)
    assert_rows_equal(reopen().read(population.CURRENT), expected)


def test_single_row_update_writes_only_two_rows(spark, warehouse, data_dir):
    def count_rows_on_disk():
        files = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    current.update_best_years(warehouse, queries.usable_rows(spark, data_dir), 1)
    initial_count = count_rows_on_disk()
    current.update_best_years(
        warehouse,
        make_valid_rows_df(
            spark, [row("PRS900000002", 2001, "Q01", 1e9, "2026-01-01")]
        ),
        2,
    )
    assert initial_count > 1_000 and count_rows_on_disk() == initial_count + 2
    assert_rows_equal(
        warehouse.read(current.BEST_YEAR).where("last_batch = 2").select("best_year"),
        [(2001,)],
    )


def test_reports_only_gold_best_years_caused_by_duplicates(spark):
    values_by_series = {
        "repeated": [(2013, 3), (2014, 2), (2014, 2)],
        "fair": [(2013, 5), (2014, 2), (2014, 2)],
        "won by NaN": [(2013, 3), (2014, 2), (2014, 2), (2015, "NaN")],
    }
    rows = [
        row(series_id, year, "Q01", value)
        for series_id, pairs in values_by_series.items()
        for year, value in pairs
    ]
    actual_df = history.years_won_by_repeats(
        silver.clean_series(table(spark, "series_rows", rows))
    )
    assert_rows_equal(actual_df, [("repeated", 2014, 4.0, 2013, 3.0)])
