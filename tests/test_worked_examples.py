"""Test queries against expected results calculated by hand from their descriptions. All input data is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from quartermill.catalog import QUERIES
from quartermill.plans.layers import bronze
from quartermill.sources.inputs import SCHEMAS
from tests import feeds
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import (
    parse_timestamp,
    make_data_file,
    document,
    make_population_record,
    page,
    response,
    row,
)


def make_quarterly_rows(series_id, year, *values):
    return [
        row(series_id, year, f"Q0{quarter}", value)
        for quarter, value in enumerate(values, start=1)
    ]


def make_delivery_rows(
    delivery_id, row_count, published_at, arrived_at=None, file_name="f"
):
    return [
        row(
            "A",
            2020,
            "Q01",
            1,
            published_at,
            arrived_at,
            delivery_id,
            file_name=file_name,
        )
        for _ in range(row_count)
    ]


def listed(series_id, **codes):
    return {
        "series_id": series_id,
        **{f"{kind}_code": code for kind, code in codes.items()},
    }


def make_landed_file_rows(files):
    return [
        {"name": name, "content": content, "landed_at": parse_timestamp("2025-01-01")}
        for name, content in files.items()
    ]


def make_remote_file_rows(files):
    return [
        {"name": name, "size": size, "content": content}
        for name, (size, content) in files.items()
    ]


def make_code_rows(*entries):
    return [dict(zip(("kind", "code", "label"), entry)) for entry in entries]


DELIVERY_INPUTS = {
    "series_rows": [
        *make_delivery_rows(1, 5, "2024-01-01", "2024-06-01T00:30"),
        *make_delivery_rows(2, 6, "2024-02-01"),
        *make_delivery_rows(3, 2, "2024-03-01") * 2,
        row(None, 2020, "Q01", 1, "2024-01-01", delivery=4, file_name="g"),
        row("B ", "2O20", "Q01", "-", "2024-01-01", delivery=5, file_name="g"),
    ]
}
EXPECTED_DELIVERY_RESULTS = {
    "feed_freshness": [
        (
            "f",
            3,
            parse_timestamp("2024-03-01"),
            parse_timestamp("2024-06-01T00:30"),
            0,
            152 * 24,
            False,
        ),
        (
            "g",
            2,
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-01"),
            152 * 24,
            0,
            True,
        ),
    ],
    "delivery_quality_alerts": [
        *(
            (delivery_id, row_count, 0, 0, "pass")
            for delivery_id, row_count in ((1, 5), (2, 6), (3, 4))
        ),
        (4, 1, 1, 1, "fail"),
        (5, 1, 0, 1, "warn"),
    ],
    "delivery_volume_drops": [
        ("f", 1, 5, None, False),
        ("f", 2, 6, None, False),
        ("f", 3, 2, 5, True),
        ("g", 4, 1, None, False),
        ("g", 5, 1, None, False),
    ],
    "frequent_series": [("A", 15, 16), ("B", 1, 16)],
    "repeated_keys": [("A", 2020, "Q01", 15, 3, 1, 1.0, 1.0)],
    "stream_quality_windows": [
        (date(2024, 1, 1), 7, 1, 1, 1, 5),
        (date(2024, 2, 1), 6, 0, 0, 0, 0),
        (date(2024, 3, 1), 4, 0, 0, 0, 0),
    ],
}

SERIES_INPUTS = {
    "series_rows": [
        *make_quarterly_rows("A", 2013, 1, 2, 3, 4, 2.5),
        *make_quarterly_rows("A", 2014, 3, 4, 5, 9, 9),
        row("A", 2014, "Q04", -4, "2025-06-01"),
        row("A", 2015, "Q01", 2, "2023-12-31"),
        *make_quarterly_rows("B", 2013, 2.5, 2.5, 2.5, 2.5),
        row("stray", 2013, "M13", 1, footnote_codes=" P, Z,Z,"),
    ],
    "series_catalog": [
        listed("A", area="XX", sector="1", measure="m", duration="2"),
        listed("B", area="nowhere", measure="m", duration="2"),
        listed("idle"),
    ],
    "population_rows": [
        make_population_record("XX", "2013", 999, "2024-01-01"),
        make_population_record("XX", " 2013", 100),
        make_population_record("XX", "2014", 200),
        make_population_record("XX", "2015", 400),
        make_population_record("YY", "1999", 5),
        make_population_record("YY", "2013Q1", None),
    ],
    "source_codes": make_code_rows(
        *(("period", f"Q0{n}") for n in range(1, 6)),
        ("footnote", "P"),
        ("sector", "1", "Mills"),
    ),
}
EXPECTED_SERIES_RESULTS = {
    "best_year_as_of": [
        (date(2024, 1, 1), "A", 2015, 2.0),
        (date(2025, 1, 1), "A", 2014, 21.0),
        (date(2025, 1, 1), "B", 2013, 10.0),
        (date(2026, 1, 1), "A", 2013, 10.0),
        (date(2026, 1, 1), "B", 2013, 10.0),
    ],
    "refresh_materialized": [
        ("A", 2014, 17.0, 2014, 21.0),
        ("B", 2013, 10.0, 2013, 10.0),
    ],
    # The empirical CDFs at 2.5 are 6/8 (2013) and 1/4 (2014); at 2 they are 1/4 (2014) and 1 (2015).
    "distribution_shift": [("2", 2014, 4, 8, 0.5), ("2", 2015, 1, 4, 0.75)],
    "annual_average_check": [
        ("A", 2013, 1.0, 2.0, 3.0, 4.0, 2.5, 0.0, "ok"),
        ("A", 2014, 3.0, 4.0, 5.0, -4.0, 9.0, 7.0, "mismatch"),
        ("A", 2015, 2.0, None, None, None, None, None, "incomplete"),
        ("B", 2013, 2.5, 2.5, 2.5, 2.5, None, None, "incomplete"),
    ],
    "referential_integrity": [
        ("unknown_series", "stray", 1),
        ("unknown_period", "M13", 1),
        ("unknown_footnote", "Z", 1),
        ("unknown_area", "nowhere", 1),
        ("unused_series", "idle", 1),
    ],
    "ranked_years": [
        ("A", 2014, 17.0, 5, 4, 1),
        ("A", 2013, 10.0, 4, 4, 2),
        ("A", 2015, 2.0, 1, 1, 3),
        ("B", 2013, 10.0, 4, 4, 1),
    ],
    "top_series_per_year": [
        ("m", "2", 2013, 1, "A", 10.0),
        ("m", "2", 2013, 2, "B", 10.0),
        ("m", "2", 2014, 1, "A", 8.0),
    ],
    "range_stats_per_area": [
        ("XX", 3, 700 / 3, math.sqrt(70_000 / 3)),
        ("YY", 0, None, None),
    ],
    "rolling_population_stats": [
        ("XX", 2013, 100, None, 1, 100.0, None),
        ("XX", 2014, 200, 1.0, 2, 150.0, math.sqrt(5_000)),
        ("XX", 2015, 400, 1.0, 3, 700 / 3, math.sqrt(70_000 / 3)),
        ("YY", 1999, 5, None, 1, 5.0, None),
    ],
    "population_forecast": [("XX", 3, 1.0, 2016, 800.0)],
    "stream_range_stats": [(3, 700 / 3, math.sqrt(70_000 / 3))],
    "best_year_population": [
        ("A", 2013, 10.0, 2.0, 2013, 100),
        ("B", 2013, 10.0, None, None, None),
    ],
    # Correlation between the values 1, 3, 2 and the populations 1, 2, 4 (in hundreds).
    "series_population_correlation": [("A", "XX", 3, 1 / math.sqrt(2 * 14 / 3))],
    "sector_year_summary": [
        ("sector_year", "1", 2013, "Mills", 1, 4, 2.5, math.sqrt(5 / 3)),
        ("sector_year", "1", 2014, "Mills", 1, 4, 2.0, math.sqrt(50 / 3)),
        ("sector_year", "1", 2015, "Mills", 1, 1, 2.0, None),
        ("sector_year", None, 2013, None, 1, 4, 2.5, 0.0),
        ("sector", "1", None, "Mills", 1, 9, 20 / 9, math.sqrt((100 - 400 / 9) / 8)),
        ("sector", None, None, None, 1, 4, 2.5, 0.0),
        ("all", None, None, None, 2, 13, 30 / 13, math.sqrt((125 - 900 / 13) / 12)),
    ],
    "expectation_metrics": [
        ("bronze_series", "has_required_columns", "fail", 17, 0),
        *(
            ("silver_series", f"valid_{name}", "drop", 17, 0)
            for name in ("series_id", "year", "period", "value")
        ),
        ("bronze_population", "has_required_fields", "fail", 6, 1),
        ("silver_population", "valid_year", "drop", 6, 1),
        ("silver_population", "valid_population", "drop", 6, 1),
    ],
}

AREA_INPUTS = {
    **SERIES_INPUTS,
    "series_rows": [
        *make_quarterly_rows("A", 2013, 1, 2) * 2,
        row("A", 1990, "Q01", 3),
        row("C", 2013, "Q01", 4),
    ],
}
EXPECTED_AREA_RESULTS = {
    "all_series_population": [
        *[("A", 2013, "Q01", 1.0, "XX", 100), ("A", 2013, "Q02", 2.0, "XX", 100)] * 2,
        ("A", 1990, "Q01", 3.0, "XX", None),
        ("C", 2013, "Q01", 4.0, None, None),
    ],
}

OLD_DATA_FILE = make_data_file("A\t2013\tQ01\t1", "A\t2013\tQ02\t2", "A\t2013\tQ03\t3")
NEW_DATA_FILE = make_data_file(
    "A\t2013\tQ02\t9", "A\t2013\tQ02\t2.0", "A\t2013\tQ03\t4", "A\t2013\tQ04\t5"
)
FILE_INPUTS = {
    "landed_files": make_landed_file_rows(
        {"pr.data.a": OLD_DATA_FILE, "pr.data.b": b"year\tx\t x\n", "pr.note": b"ab"}
    ),
    "remote_files": make_remote_file_rows(
        {
            "pr.data.a": (None, NEW_DATA_FILE),
            "pr.note": (2, b"a\xe5"),
            "pr.new": (7, None),
        }
    ),
    "listing_pages": [
        page("one/", "pr.data.a", "pr.note", "pr.note", "pr.new", "pr.dead"),
        page("two/"),
    ],
    "api_responses": [
        response(1, document(("2013", 1), pages=9, total=9), "2025-01-01"),
        response(2, document(("2013", 1), ("2014", 2), pages=2, total=3), "2025-02-01"),
        response(3, document(("2015", 3), pages=2, total=3), "2025-03-01", page=2),
        response(4, document(pages=5, total=5), "2025-04-01", page=3, status=500),
        response(5, "[", area_code="YY"),
    ],
}
EXPECTED_FILE_RESULTS = {
    "file_version_diff": [
        ("pr.data.a", "A", 2013, "Q01", "removed", 1.0, None),
        ("pr.data.a", "A", 2013, "Q03", "revised", 3.0, 4.0),
        ("pr.data.a", "A", 2013, "Q04", "added", None, 5.0),
    ],
    "header_drift": [
        ("pr.data.a", "", "", False, False),
        ("pr.data.b", "series_id,period,value,footnote_codes", "x,x", True, True),
    ],
    "diff_by_size": [
        ("pr.data.a", "size_unknown", None, len(OLD_DATA_FILE)),
        ("pr.new", "new", 7, None),
    ],
    "diff_by_content": [
        ("pr.data.a", "resized", len(NEW_DATA_FILE), len(OLD_DATA_FILE)),
        ("pr.note", "edited", 2, 2),
    ],
    "decode_latin1": [
        (
            "pr.data.a",
            NEW_DATA_FILE.decode(),
            len(NEW_DATA_FILE),
            len(NEW_DATA_FILE),
            False,
        ),
        ("pr.note", "aå", 2, 3, True),
    ],
    "sync_summary": [("one/", 1, 1, 2, len(NEW_DATA_FILE)), ("two/", 0, 0, 0, 0)],
    "agg_file_totals": [(3, len(OLD_DATA_FILE) + 12, 0.0)],
    "api_page_completeness": [
        ("XX", 2, 2, 3, 3, True),
        ("YY", 0, None, 0, None, False),
    ],
}

HEADLINE_SERIES_ID = "PRS900000002"
LINES_WITH_SERIES_ID = [
    (f"{HEADLINE_SERIES_ID}  ", "2013", "Q01", "  1.5"),
    (HEADLINE_SERIES_ID, "2013", "Q02", "2.5"),
    ("A", "2013", "Q05", "NaN"),
    ("A", "213", "Q01", "2.5"),
    ("A", "2O13", "Q01", "-"),
]
FORMAT_VARIANT_INPUTS = {
    "series_rows": [
        row(*line) for line in [*LINES_WITH_SERIES_ID, (None, "2013", "Q01", "2.5")]
    ],
    "series_catalog": [listed("A", sector="1"), listed("B", sector="2")],
    "source_codes": make_code_rows(("sector", "1", "Farms"), ("measure", "2", "Hours")),
}
FIRST_QUARTER = (HEADLINE_SERIES_ID, 2013, "Q01", 1.5, None)
SECOND_QUARTER = (HEADLINE_SERIES_ID, 2013, "Q02", 2.5, None)
YEARLY_MEAN = ("A", 2013, "Q05", math.nan, None)
TOO_EARLY = ("A", 213, "Q01", 2.5, None)
EXPECTED_FORMAT_VARIANT_RESULTS = {
    "filter_not_null": [(*line, None) for line in LINES_WITH_SERIES_ID],
    "project_append": [
        (*FIRST_QUARTER, True),
        (*SECOND_QUARTER, True),
        (*YEARLY_MEAN, False),
        (*TOO_EARLY, True),
    ],
    "filter_in_list": [FIRST_QUARTER, SECOND_QUARTER, TOO_EARLY],
    "filter_equals": [FIRST_QUARTER],
    "expect_or_drop": [FIRST_QUARTER, SECOND_QUARTER, YEARLY_MEAN],
    "agg_grouped_sum": [(HEADLINE_SERIES_ID, 2013, 4.0), ("A", 213, 2.5)],
    "str_trim": [
        (f"{HEADLINE_SERIES_ID}  ", 1, HEADLINE_SERIES_ID),
        (HEADLINE_SERIES_ID, 1, HEADLINE_SERIES_ID),
        ("A", 3, "A"),
        (None, 1, None),
    ],
    "cast_int": [("2013", 4, 2013), ("213", 1, 213), ("2O13", 1, None)],
    "cast_double": [
        ("  1.5", 1, 1.5),
        ("2.5", 3, 2.5),
        ("NaN", 1, math.nan),
        ("-", 1, None),
    ],
    "join_left": [("A", "1", "Farms"), ("B", "2", None)],
    "scan_table": [
        ("A", None, "1", None, None, None, None),
        ("B", None, "2", None, None, None, None),
    ],
}

POPULATION_METADATA = {
    "country": {"id": "Y", "value": "Yland"},
    "indicator": {"id": "POP", "value": "Residents"},
}
POPULATION_INPUTS = {
    "population_rows": [
        make_population_record("XX", "2012", 10),
        make_population_record("XX", "2013", 30, "2025-02-01"),
        make_population_record("XX", "2013", 20, "2025-01-01"),
        make_population_record("YY", "2013", 30) | POPULATION_METADATA,
        make_population_record("YY", "2019", 10),
        make_population_record("YY", "2013Q1", 5),
    ]
}
EXPECTED_POPULATION_RESULTS = {
    "project_rename": [
        *(
            ("XX", None, None, None, year, value)
            for year, value in (("2012", 10), ("2013", 30), ("2013", 20))
        ),
        *(
            ("YY", None, None, None, year, value)
            for year, value in (("2019", 10), ("2013Q1", 5))
        ),
        ("YY", "Y", "Yland", "POP", "2013", 30),
    ],
    "filter_range": [("XX", 2013, 20), ("XX", 2013, 30), ("YY", 2013, 30)],
    "agg_mean": [(20.0,)],
    "agg_stddev": [(10.0,)],
    "window_row_number": [
        ("XX", 2013, 30, 1),
        ("XX", 2012, 10, 2),
        ("YY", 2013, 30, 1),
        ("YY", 2019, 10, 2),
    ],
    "top_per_group": [("XX", 2012, 10), ("XX", 2013, 30), ("YY", 2019, 10)],
    "sort_global": [
        ("XX", 2012, 10),
        ("XX", 2013, 30),
        ("YY", 2013, 30),
        ("YY", 2019, 10),
    ],
    "sink_table": [
        ("bronze_population", bronze.POPULATION.comment, "bronze", "raw", 6)
    ],
}

POPULATION_JSON = document(("2013", 3_000_000_000), ("2014", "n/a"))
MALFORMED_DATA_FILE = make_data_file(
    "A \t2013\tQ01\t 1\tP",
    "\t2014",
    header="series_id \tyear\tperiod\t value\tfootnote_codes",
)
JSON_WITHOUT_VALUES = b'[{},[{"date":"2013"},7]]'
LANDING_INPUTS = {
    "landed_files": make_landed_file_rows(
        {
            "pr.data.a": MALFORMED_DATA_FILE.ljust(1_536),
            "population.json": JSON_WITHOUT_VALUES,
            "_": b"",
        }
    ),
    "listing_pages": [page("one/", "pr.a", "pr.a", "x&amp;y"), {"url": "failed/"}],
    "api_responses": [
        response(1, POPULATION_JSON),
        response(2, "[{}]"),
        response(3, None, status=None),
    ],
}
EXPECTED_LANDING_RESULTS = {
    "scan_delimited": [
        ("pr.data.a", "A ", "2013", "Q01", " 1", "P"),
        ("pr.data.a", None, "2014", None, None, None),
    ],
    "scan_json_envelope": [
        ("population.json", 1, '{"date":"2013"}'),
        ("population.json", 2, None),
    ],
    "scan_file_manifest": [("pr.data.a", 1_536), ("population.json", 24), ("_", 0)],
    "normalize_headers": [
        ("series_id ", "series_id", 1),
        (" value", "value", 1),
        *((name, name, 1) for name in ("year", "period", "footnote_codes")),
    ],
    "str_prefix": [("pr.data.a", 1_536)],
    "label_source": [("BLS", 2, 1_536), ("Population", 1, 24)],
    "size_units": [
        ("pr.data.a", 1_536, 1.5, 0.0),
        ("population.json", 24, 0.02, 0.0),
        ("_", 0, 0.0, 0.0),
    ],
    "str_basename": [*[("one/", "/d/pr.a", "pr.a")] * 2, ("one/", "/d/x&y", "x&y")],
    "str_join_path": [("one/pr.a", "landing/pr.a")],
    "json_record_count": [(1, 2), (2, 0), (3, 0)],
    "cast_long": [("3000000000", 1, 3_000_000_000), ("n/a", 1, None)],
}

REVISION_INPUTS = {
    "series_rows": [
        *make_quarterly_rows("A", 2020, 1, 1, 1),
        *(
            row("A", 2020, *line, "2024-02-01", delivery=2)
            for line in (("Q01", 2), ("Q02", -2), ("Q03", 1))
        ),
        *make_quarterly_rows("B", 2020, 5),
    ],
    "series_catalog": [listed("A", measure="m", duration="1")],
}
EXPECTED_REVISION_RESULTS = {
    "revision_bias": [
        ("m", "1", 3, 2, -1.0, 2.0, 2.0),
        (None, None, 1, 0, None, None, None),
    ]
}

EXAMPLES = [
    (DELIVERY_INPUTS, EXPECTED_DELIVERY_RESULTS),
    (SERIES_INPUTS, EXPECTED_SERIES_RESULTS),
    (AREA_INPUTS, EXPECTED_AREA_RESULTS),
    (FILE_INPUTS, EXPECTED_FILE_RESULTS),
    (FORMAT_VARIANT_INPUTS, EXPECTED_FORMAT_VARIANT_RESULTS),
    (POPULATION_INPUTS, EXPECTED_POPULATION_RESULTS),
    (LANDING_INPUTS, EXPECTED_LANDING_RESULTS),
    (REVISION_INPUTS, EXPECTED_REVISION_RESULTS),
]
EXPECTED_RESULTS = {
    name: rows
    for _, expected_results in EXAMPLES
    for name, rows in expected_results.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, input_dir):
        return QUERIES[name](spark, str(input_dir)).toArrow()

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for tables, expected_results in EXAMPLES:
            input_dir = tmp_path_factory.mktemp("example")
            for table in SCHEMAS:
                feeds.write_part_file(input_dir, table, tables.get(table, []))
            futures |= {
                name: pool.submit(run_query, name, input_dir)
                for name in expected_results
            }
        yield futures


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED_RESULTS[name])


def test_sort_global_returns_rows_in_order(results):
    assert rows_of(results["sort_global"].result()) == EXPECTED_RESULTS["sort_global"]
