"""Small, hand-computed test cases for the most error-prone analytics rules."""

from quartermill.plans.analytics import indexes, movements, population, sectors
from quartermill.plans.revisions.current import get_current_values, to_calendar_quarters
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.feeds import table, make_usable_df

START_QUARTER = 2020 * 4


def quarters(spark, **series):
    panel = {
        name: {START_QUARTER + t: v for t, v in enumerate(values) if v is not None}
        for name, values in series.items()
    }
    return to_calendar_quarters(get_current_values(make_usable_df(spark, panel)))


def figures(spark, *rows):
    return create_small_dataframe(
        spark, rows, "area_code string, year int, population bigint"
    )


def test_gaps_are_reported_and_changes_from_missing_quarters_are_null(spark):
    series_df = quarters(spark, A=[1, 2, 4, None, None, 10, 20, 30, 40])
    assert_rows_equal(
        movements.find_gaps(series_df), [("A", 2020, "Q04", 2021, "Q01", 2)]
    )
    assert_rows_equal(
        movements.changes(series_df)
        .where("year > 2020")
        .drop("series_id", "year", "period"),
        [
            (10.0, None, 8.0, None),
            (20.0, 10.0, 16.0, None),
            (30.0, 10.0, None, None),
            (40.0, 10.0, None, 100.0),
        ],
    )


def test_seasonal_adjustment_recovers_linear_trend(spark):
    seasonal_values = [t + [3, -1, 0, -2][t % 4] for t in range(8)]
    adjusted_df = movements.adjust_for_seasonality(
        quarters(spark, A=seasonal_values, too_short=seasonal_values[:7])
    )
    assert_rows_equal(
        adjusted_df.select("series_id", "adjusted"), [("A", float(t)) for t in range(8)]
    )


def test_growth_rates_compound_into_index_until_first_gap(spark):
    series_df = quarters(
        spark, level=[1, 2, 1, 4, 6, None, 8], growth=[0, 100, -50, 300, 50, None, 10]
    )
    catalog_rows = [
        {"series_id": "level", "duration_code": "3"},
        {"series_id": "growth", "duration_code": "2"},
    ]
    rebased_df = indexes.rebase_series(
        series_df, table(spark, "series_catalog", catalog_rows), 2020
    )
    expected_before_gap = [
        (name, value)
        for name in ("level", "growth")
        for value in (50.0, 100.0, 50.0, 200.0, 300.0)
    ]
    assert_rows_equal(
        rebased_df.select("series_id", "index_value"),
        [*expected_before_gap, ("level", 400.0)],
    )


def test_missing_years_are_interpolated_at_constant_growth_rate(spark):
    interpolated_df = population.interpolate_population(
        figures(spark, ("A", 2010, 100), ("A", 2011, 0), ("A", 2013, 800))
    )
    expected = [
        (2010, 100, False),
        (2011, 200, True),
        (2012, 400, True),
        (2013, 800, False),
    ]
    assert_rows_equal(interpolated_df.drop("area_code"), expected)


def test_areas_are_weighted_by_last_known_population_not_series_count(spark):
    growth_rates = {"small 1": 4, "small 2": 6, "large 1": 1, "uncounted 1": 99}
    usable_df = make_usable_df(
        spark, {name: {START_QUARTER: value} for name, value in growth_rates.items()}
    )
    catalog_rows = [
        {
            "series_id": n,
            "area_code": n.split()[0],
            "sector_code": "1",
            "duration_code": "2",
        }
        for n in growth_rates
    ]
    population_df = figures(
        spark, ("small", 2020, 10), ("large", 2018, 30), ("large", 2021, 1_000)
    )
    weighted_df = sectors.weighted_growth(
        usable_df, table(spark, "series_catalog", catalog_rows), population_df
    )
    assert_rows_equal(weighted_df, [("1", 2020, "Q01", 2, 3.0, 2.0)])


def test_population_join_handles_area_with_many_years(strained):
    series_df = create_small_dataframe(
        strained,
        [("A", 7)] * 9 + [("A", -1), ("unlisted", 7)],
        "series_id string, year int",
    )
    catalog_df = table(
        strained, "series_catalog", [{"series_id": "A", "area_code": "old"}]
    )
    population_df = figures(
        strained, *(("old", year, 10 * year) for year in range(1_000))
    )
    expected = [("A", 7, "old", 70)] * 9 + [
        ("A", -1, "old", None),
        ("unlisted", 7, None, None),
    ]
    assert_rows_equal(
        population.with_area_population(series_df, catalog_df, population_df), expected
    )
