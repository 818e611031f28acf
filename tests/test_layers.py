"""Test the bronze, silver and gold layers. All input files, including corrupted ones, are synthetic."""

import json
import math

import pytest

from quartermill.operators.rules import RuleViolation
from quartermill.plans.layers import bronze, gold, queries, refresh, silver, statements
from quartermill.plans.layers.publishing import RULE_METRICS
from quartermill.sources import delimited
from quartermill.sources.inputs import read_input
from quartermill.sources.landing import LandingFolder
from quartermill.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import make_data_file, document, failing, put, row, table

QUERY_PARAMS = gold.ReportParams(series_id="AAA")

OBSERVATIONS = make_data_file(
    "AAA   \t2013\tQ01\t   1.5\t",
    "AAA   \t2013\tQ02\t   2.5\t",
    "AAA   \t2014\tQ01\t   4.0\tR",
    "AAA   \t2014\tQ05\t  99.0\t",
    "AAA   \t2020\tQ01\t   0.5\t",
    "BBB   \t2013\tQ01\t  -3.0\t",
    "BBB   \t2014\tQ01\t  -1.0\t",
    "BBB   \t2015\tQ01\t     -\t",
    "BBB   \tn/a\tQ01\t   7.0\t",
    "CCC   \t2013\tQ05\t   8.0\t",
)
POPULATION = document(
    ("2019", 900),
    ("2018", 300),
    ("2014", 200),
    ("2013", 100),
    ("2012", 50),
    ("2013Q1", 7),
)
EXPECTED_BEST_YEARS = [("AAA", 2013, 4.0), ("BBB", 2014, -1.0)]


def test_refresh_builds_all_tables_with_metadata_and_rerun_overwrites_them(
    spark, warehouse, folder
):
    put(
        folder,
        {
            "pr.data.0": OBSERVATIONS,
            "population.json": POPULATION,
            "pr.notes": "not data",
        },
    )
    counts = refresh.refresh(
        spark, str(folder), warehouse.schema, warehouse.root, QUERY_PARAMS
    )
    assert_rows_equal(
        refresh.summarize_by_layer(counts),
        [("bronze", 2, 16), ("silver", 2, 13), ("gold", 3, 6), ("total", 7, 35)],
    )
    assert_rows_equal(warehouse.read(gold.RANGE_STATS), [(200.0, 100.0)])
    assert_rows_equal(warehouse.read(gold.BEST_YEAR), EXPECTED_BEST_YEARS)
    assert_rows_equal(
        warehouse.read(gold.SERIES_POPULATION),
        [(2013, 1.5, 100), (2014, 4.0, 200), (2020, 0.5, None)],
    )
    violations_df = warehouse.read(RULE_METRICS).where("violations > 0")
    series_violations = [
        ("valid_year", 10, 1, "silver_series"),
        ("valid_value", 10, 1, "silver_series"),
    ]
    assert_rows_equal(
        violations_df, [*series_violations, ("valid_year", 6, 1, "silver_population")]
    )

    put(folder, {"pr.data.0": make_data_file("AAA\t2018\tQ01\t1")})
    refresh.refresh(spark, str(folder), warehouse.schema, warehouse.root, QUERY_PARAMS)
    assert_rows_equal(warehouse.read(gold.SERIES_POPULATION), [(2018, 1.0, 300)])
    for table_spec in refresh.TABLES:
        assert warehouse.comment(table_spec) == table_spec.comment
        assert warehouse.properties(table_spec).items() >= table_spec.properties.items()


def test_refresh_raises_on_missing_landing_folder(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh(
            spark, str(tmp_path / "mistyped"), warehouse.schema, warehouse.root
        )


def test_restarted_refresh_resumes_without_reloading_bronze(
    warehouse, landing, folder, monkeypatch
):
    put(folder, {"pr.data.0": OBSERVATIONS})
    run = refresh.RefreshRun(warehouse, landing, run_id="monday")
    typed_series = silver.typed_series
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(
            silver,
            "typed_series",
            lambda raw_df: failing(typed_series(raw_df), "series_id = 'BBB'"),
        )
        run.series()
    assert not warehouse.exists(silver.SERIES) and not warehouse.exists(gold.BEST_YEAR)

    assert_rows_equal(run.series(), EXPECTED_BEST_YEARS)
    assert warehouse.superseded(bronze.SERIES) == []
    refresh.RefreshRun(warehouse, landing, run_id="tuesday").series()
    assert len(warehouse.superseded(bronze.SERIES)) == 1


@pytest.mark.parametrize("split_bytes", [10**6, 0], ids=["whole", "in parts"])
def test_each_series_file_is_parsed_with_its_own_header(
    spark, warehouse, folder, split_bytes
):
    ragged_lines = [' \t2013\tQ01\t"1\t\tbeyond', "\t \t", "#\xe5\x85\t2014\tQ\r2"]
    valid_files = {
        "pr.data.padded": b"\r\n \n" + make_data_file(*ragged_lines, end="\r\n"),
        "pr.data.re ordered+%25": make_data_file(
            "x\tQ03\tB\t2015", header="status \tperiod\tseries_id\tyear"
        )[:-1],
        "pr.data.header-only": make_data_file(),
    }
    invalid_files = {
        "pr.data.collision": make_data_file(
            "A\t2013\tQ01\t1\t2", header="series_id\tyear\tperiod\tvalue\t value"
        ),
        "pr.data.cut": make_data_file("A\t2013\tQ01\t1", "A\t20"),
        "pr.data.renamed": make_data_file(
            "A\t2013\tQ01", header="series_id\tyear\tPeriod"
        ),
    }
    put(
        folder,
        {
            **valid_files,
            **invalid_files,
            "pr.data.empty": b"",
            "pr.other": make_data_file("A\t2013\tQ01\t1"),
        },
    )
    bronze_df = bronze.load_series(
        warehouse, LandingFolder(spark, str(folder), split_bytes)
    )
    assert bronze_df.columns == ["file_name", *bronze.SERIES_COLUMNS, "status"]
    assert_rows_equal(
        bronze_df,
        [
            ("pr.data.padded", " ", "2013", "Q01", '"1', None, None),
            ("pr.data.padded", "#\xe5\x85", "2014", "Q\r2", None, None, None),
            ("pr.data.re ordered+%", "B", "2015", "Q03", None, None, "x"),
        ],
    )
    rejected_df = (
        warehouse.read(bronze.SERIES_LOAD_REPORT)
        .where("state = 'refused'")
        .select("file_name", "problem")
    )
    assert_rows_equal(
        rejected_df,
        zip(
            invalid_files,
            ["repeated_column", "has_required_columns", "has_required_columns"],
        ),
    )


def test_large_file_is_split_across_tasks(spark, folder):
    lines = [f"S{n}\t2013\tQ01\t{n}" for n in range(5_000)]
    put(
        folder,
        {
            "pr.data.large": make_data_file(*lines, end="\r\n"),
            "pr.data.0": OBSERVATIONS,
        },
    )
    bronze_df = bronze.load_series(
        Warehouse.scratch(spark), LandingFolder(spark, str(folder), split_bytes=10_000)
    )
    large_file_df = bronze_df.where("file_name = 'pr.data.large'")
    assert_rows_equal(
        large_file_df.select("series_id", "value"),
        [(f"S{n}", str(n)) for n in range(5_000)],
    )
    assert (
        large_file_df.select("_metadata.file_name").distinct().count() > 3
        and bronze_df.count() == 5_010
    )


@pytest.mark.parametrize("split_bytes", [10**6, 16], ids=["whole", "in parts"])
def test_control_byte_handling_is_independent_of_split_size(
    spark, warehouse, folder, split_bytes
):
    valid_data = make_data_file(*["A\t2013\tQ01\t1"] * 3)
    put(
        folder,
        {
            "pr.data.eof": valid_data + b"\x1a",
            "pr.data.nul": valid_data + b"\0\0\n",
            "pr.data.nbsp": b"\xa0\n" + valid_data,
        },
    )
    bronze.load_series(warehouse, LandingFolder(spark, str(folder), split_bytes))
    expected = [
        ("pr.data.eof", "refused", 0),
        ("pr.data.nul", "refused", 0),
        ("pr.data.nbsp", "loaded", 3),
    ]
    assert_rows_equal(
        warehouse.read(bronze.SERIES_LOAD_REPORT).select(
            "file_name", "state", "row_count"
        ),
        expected,
    )


def test_load_stores_validated_rows_even_if_source_file_changes(
    warehouse, landing, folder
):
    put(folder, {"pr.data.0": make_data_file("A\t2013\tQ01\t1")})
    load = bronze.prepare_series_load(delimited.read_lines(landing, "*"))
    put(folder, {"pr.data.0": make_data_file("cut\t20")})
    assert_rows_equal(
        load.store(warehouse), [("pr.data.0", "A", "2013", "Q01", "1", None)]
    )


def test_wide_schema_document_loads_with_other_documents(warehouse, landing, folder):
    record = {"date": "2013", "value": 1, "extra": {f"k{i}": i for i in range(5_001)}}
    put(
        folder,
        {
            "population.json": POPULATION,
            "population.wide.json": json.dumps([{}, [record]]),
        },
    )
    assert_rows_equal(
        bronze.load_population(warehouse, landing).select("extra.k5000"),
        [(None,)] * 6 + [(5_000,)],
    )


def test_strict_refresh_failure_reports_rule_and_file_and_leaves_tables_unchanged(
    spark, warehouse, folder
):
    def run_strict_refresh():
        refresh.refresh(
            spark,
            str(folder),
            warehouse.schema,
            warehouse.root,
            QUERY_PARAMS,
            strict=True,
        )

    put(folder, {"pr.data.0": OBSERVATIONS})
    with pytest.raises(
        refresh.RefreshAbortedError, match="no file has landed for bronze_population"
    ):
        run_strict_refresh()
    assert not any(map(warehouse.exists, refresh.TABLES))

    put(folder, {"population.json": POPULATION})
    run_strict_refresh()
    files_before = [
        warehouse.read(table_spec).inputFiles() for table_spec in refresh.TABLES
    ]
    put(
        folder,
        {
            "pr.data.0": OBSERVATIONS + b"AAA\t20",
            "population.json": document(("2013", 1)),
        },
    )
    with pytest.raises(
        refresh.RefreshAbortedError, match=r"has_required_columns, such as pr\.data\.0"
    ) as exc_info:
        run_strict_refresh()
    assert exc_info.value.unsound_files == {"bronze_series": 1, "bronze_population": 0}
    assert [
        warehouse.read(table_spec).inputFiles() for table_spec in refresh.TABLES
    ] == files_before
    assert_rows_equal(warehouse.read(gold.BEST_YEAR), EXPECTED_BEST_YEARS)


def test_document_load_preserves_all_fields_and_number_formatting(
    warehouse, landing, folder
):
    record = '{"date": 2013, "value": 1.50, "country": {"id": "\\u00f6", "value": "n"}, "margin": 1e2, "tags": [1.0]}'
    invalid_files = {
        "population.cut.json": ("not_json", POPULATION[:-1]),
        "population.empty.json": ("not_json", ""),
        "population.message.json": ("no_records", '[{"message": "bad"}]'),
        "population.null.json": ("no_records", "[{}, null]"),
        "population.scalar.json": ("has_required_fields", f"[{{}}, [{record}, 1]]"),
        "population.valueless.json": (
            "has_required_fields",
            document(("2013", 1), ("2014", None)),
        ),
    }
    put(folder, {name: text for name, (_, text) in invalid_files.items()})
    put(
        folder,
        {
            "population.json": f"[[{{}}],\n[{record},\n{record}]]",
            "population.none.json": "[1, []]",
        },
    )
    bronze_df = bronze.load_population(warehouse, landing)
    actual = bronze_df.select(
        "file_name", *bronze.POPULATION_COLUMNS, "country.value", "margin", "tags"
    ).collect()
    assert (
        actual
        == [("population.json", None, "2013", "1.50", "ö", "n", 100.0, ["1.0"])] * 2
    )
    rejected_df = (
        warehouse.read(bronze.POPULATION_LOAD_REPORT)
        .where("state = 'refused'")
        .select("file_name", "problem")
    )
    assert_rows_equal(
        rejected_df, [(name, reason) for name, (reason, _) in invalid_files.items()]
    )


def test_strict_update_aborts_on_violation_and_leaves_table_unchanged(spark, warehouse):
    valid_row = row("A", 2013, "Q01", 1)
    invalid_row = row("A", 2013, "Q02", "n/a")
    silver.store_series(
        warehouse, table(spark, "series_rows", [valid_row]), strict=True
    )
    with pytest.raises(RuleViolation, match="valid_value"):
        silver.store_series(
            warehouse,
            table(spark, "series_rows", [valid_row, valid_row, invalid_row]),
            strict=True,
        )
    assert_rows_equal(warehouse.read(silver.SERIES), [("A", 2013, "Q01", 1.0, None)])


def test_valid_and_quarantined_row_counts_sum_to_input_count(
    spark, warehouse, data_dir
):
    raw_df = read_input(spark, data_dir, "series_rows")
    quarantined_df = silver.store_with_quarantine(
        warehouse, raw_df, {"modest": "abs(value) < 5"}
    )
    assert (
        0
        < quarantined_df.count()
        == raw_df.count() - warehouse.read(silver.SERIES).count()
    )


def test_best_year_sums_duplicates_breaks_ties_by_earliest_year_and_ranks_nan_first(
    spark,
):
    values = {
        "repeated": [(2013, 3), (2014, 2), (2014, 2)],
        "tied": [(2014, 0.1), (2014, 0.2), (2013, 0.3)],
        "nan": [(2013, "Infinity"), (2014, "NaN"), (2015, "NaN")],
    }
    raw_rows = [
        row(name, year, "Q01", value)
        for name, pairs in values.items()
        for year, value in pairs
    ]
    clean_df = silver.clean_series(table(spark, "series_rows", raw_rows))
    clean_df.createOrReplaceTempView("made_up_series")
    expected = [("repeated", 2014, 4.0), ("tied", 2013, 0.3), ("nan", 2014, math.nan)]
    assert_rows_equal(gold.compute_best_years(clean_df), expected)
    assert_rows_equal(
        statements.run(spark, statements.BEST_YEAR, series_table="made_up_series"),
        expected,
    )


def test_sql_matches_dataframe_api_with_custom_params(spark, warehouse, data_dir):
    series_df = silver.store_series(
        warehouse, read_input(spark, data_dir, "series_rows")
    )
    population_df = silver.store_population(
        warehouse, read_input(spark, data_dir, "population_rows")
    )
    params = gold.ReportParams(1990, 1991, ("Q05",), period="Q03", area_code=None)
    expected_by_statement = {
        statements.RANGE_STATS: gold.store_range_stats(
            warehouse, population_df, params
        ),
        statements.BEST_YEAR: gold.store_best_years(warehouse, series_df, params),
        statements.SERIES_POPULATION: gold.store_series_population(
            warehouse, series_df, population_df, params
        ),
    }
    table_names = warehouse.name_of(silver.SERIES), warehouse.name_of(silver.POPULATION)
    for statement, expected_df in expected_by_statement.items():
        assert not expected_df.isEmpty()
        assert_rows_equal(
            statements.run(spark, statement, params, *table_names), rows_of(expected_df)
        )


@pytest.mark.parametrize(
    "ask", [queries.gold_series_population, queries.sql_series_population]
)
def test_series_population_is_sorted_by_year(strained, data_dir, ask):
    years = [item[0] for item in rows_of(ask(strained, data_dir))]
    assert len(set(years)) > 1 and years == sorted(years)
