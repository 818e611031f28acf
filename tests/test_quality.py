"""Data quality tests against brute-force and hand-computed results. Malformed values and bodies are synthetic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import rand

from quartermill.operators.skew import HOT_KEY_ROWS_SETTING
from quartermill.plans.layers.silver import get_rejected_rows
from quartermill.plans.quality import (
    deliveries,
    distributions,
    observations,
    repairs,
    responses,
)
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import document, response, row, table


def test_sample_is_deterministic_and_unbiased_by_duplicates(spark):
    positions = [(file, n) for file in range(50) for n in range(100)]
    lines = [
        row(None, "x", "Q01", n, delivery=file, line_no=n, file_name=f"f{file}")
        for file, n in positions
    ]
    short_file_lines = [
        row("A", 2013, "Q01", None, delivery=99, file_name="short")
    ] * 30
    raw_df = table(
        spark,
        "series_rows",
        lines + [line for line in lines if line["line_no"] < 50] * 3 + short_file_lines,
    )
    sample = rows_of(deliveries.sample_lines(raw_df))

    assert len(set(sample)) == len(sample)
    assert Counter(record[2] for record in sample) == {
        **{f"f{file}": 20 for file in range(50)},
        "short": 1,
    }
    assert all(record[6] == str(record[1]) for record in sample if record[2] != "short")
    assert abs(sum(record[1] < 50 for record in sample) - 500) < 4 * math.sqrt(
        1000 * 0.25 * 0.8
    )
    assert_rows_equal(
        deliveries.sample_lines(raw_df.orderBy(rand(1)).repartition(7)), sample
    )
    assert set(rows_of(deliveries.sample_lines(raw_df, seed=1))) != set(sample)


def test_approximate_quantiles_are_input_values_within_rank_tolerance(strained):
    values = np.random.default_rng(0).lognormal(size=60_000).round(2).tolist()
    rows = [
        ("listed" if n % 3 else "unlisted", 2020, "Q01", value)
        for n, value in enumerate(values)
    ]
    rows += [("listed", 213, "Q02", -1.0), ("listed", 213, "Q05", 9.0)]
    groups = defaultdict(list)
    for series_id, year, _, value in rows[:-1]:
        groups["2" if series_id == "listed" else None, year].append(value)

    valid_df = create_small_dataframe(
        strained, rows, "series_id string, year int, period string, value double"
    ).repartition(6)
    catalog_df = table(
        strained, "series_catalog", [{"series_id": "listed", "duration_code": "2"}]
    )
    actual = rows_of(distributions.estimate_percentiles(valid_df, catalog_df))
    assert {record[:2]: record[2] for record in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for duration_code, year, count, *quantiles in actual:
        sorted_values = sorted(groups[duration_code, year])
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_distinct_series_estimates_are_within_tolerance_and_include_empty_id(spark):
    rows = [
        (f"S{n}", year)
        for year in (2012, 2013, 2018)
        for n in range((year - 2012) * 9_000, 60_000)
    ]
    rows += [("", 213), ("", 213), ("s1", 213), ("S1", 213)]
    clean_df = create_small_dataframe(
        spark, rows, "series_id string, year int"
    ).repartition(4)
    ids_by_span = defaultdict(list)
    for series_id, year in rows:
        for span in (str(year), "all", *["2013-2018"] * (2013 <= year <= 2018)):
            ids_by_span[span].append(series_id)
    actual = rows_of(distributions.estimate_series_counts(clean_df, 2013, 2018))
    assert {span: count for span, count, _ in actual} == {
        span: len(ids) for span, ids in ids_by_span.items()
    }
    assert all(
        abs(estimate / len(set(ids_by_span[span])) - 1) < 0.03
        for span, _, estimate in actual
    )


@pytest.mark.parametrize("heavy_rows", [1, 4, 100], ids=["heavy", "mixed", "light"])
def test_duplicate_counts_are_independent_of_hot_key_threshold(spark, heavy_rows):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, heavy_rows)
    lines_by_key = {
        ("A", 2020, "Q01"): [(1, 2.5), (1, 2.5), (3, -1.0), (None, 7.0), (2, 2.5)],
        ("A", 2020, "q01"): [(1, 2.5)],
        ("no delivery", 213, "M13"): [(None, 1.0), (None, 2.0)],
        ("no value", 2020, "Q01"): [(1, 1.0), (2, 3.0), (3, None)],
        ("", 2020, ""): [(1, -0.0), (2, 0.0), (2, -0.0)],
        (None, None, None): [(1, 4.0), (1, 4.0)],
    }
    rows = [(*key, *line) for key, lines in lines_by_key.items() for line in lines]
    schema = (
        "series_id string, year int, period string, delivery_id bigint, value double"
    )
    expected = [
        ("A", 2020, "Q01", 5, 3, 3, -1.0, 7.0),
        ("no delivery", 213, "M13", 2, 0, 2, 1.0, 2.0),
        ("no value", 2020, "Q01", 2, 3, 2, 1.0, 3.0),
        ("", 2020, "", 3, 2, 1, 0.0, 0.0),
        (None, None, None, 2, 1, 1, 4.0, 4.0),
    ]
    actual = rows_of(
        observations.repeated_keys(create_small_dataframe(session, rows, schema))
    )
    # Compare reprs to distinguish -0.0 from 0.0.
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert_rows_equal(
        observations.repeated_keys(create_small_dataframe(session, [], schema)), []
    )


def test_dead_letters_preserve_body_and_reference_next_successful_response(spark):
    calls = [
        response(5, " oops ", "2025-01-01", status=None),
        response(4, document(), "2025-01-02", status=429),
        response(3, document(), "2025-01-03"),
        response(6, "[{}, [", "2025-01-03"),
        response(7, "[{}]", "2025-01-04"),
        response(8, document(("2013", None)), "2025-01-04"),
        response(9, document(), "2025-01-05", name="other.json"),
    ]
    bodies_by_id = {call["response_id"]: call["body"] for call in calls}
    expected = [(5, "no_answer", 3), (4, "http_error", 3)]
    expected += [
        (6, "not_json", None),
        (7, "no_records", None),
        (8, "missing_field", None),
    ]
    dead_letters_df = responses.get_dead_letters(table(spark, "api_responses", calls))
    expected_with_bodies = [(*record, bodies_by_id[record[0]]) for record in expected]
    assert_rows_equal(
        dead_letters_df.select("response_id", "reason", "recovered_by", "body"),
        expected_with_bodies,
    )


def test_malformed_values_are_repaired_only_when_unambiguous(spark):
    raw_values = [
        ("2O13", "1"),
        ("2013", " 1,204.5"),
        ("2013", "3.2*"),
        ("2013", "1,204"),
        ("FY13", "1"),
        ("2013", "1"),
    ]
    rejected_df = get_rejected_rows(
        table(
            spark,
            "series_rows",
            [row("A", year, "Q01", value) for year, value in raw_values],
        )
    )
    assert_rows_equal(
        repairs.recover_quarantined_rows(rejected_df).select("year", "value"),
        [(2013, 1.0), (2013, 1204.5), (2013, 3.2)],
    )
