"""Bronze layer: load landed files into tables without trimming or casting.

Fail rules guard against schema drift in the source. Each file is loaded all-or-nothing: if any row
violates a rule, the file is rejected and listed in the load report, while the other files still load.
Files are read and parsed once, so the rows written are exactly the rows that were validated.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from quartermill.functions.columns import sanitize_column_name
from quartermill.functions.files import DATA_FILE_GLOB, API_DOCUMENT_GLOB
from quartermill.operators import records
from quartermill.operators.rules import Rules, is_violated
from quartermill.session import run_concurrently
from quartermill.sources import delimited, documents
from quartermill.sources.batches import BATCH_COLUMN, GENERATION_COLUMN
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import LOAD_COLUMN, Table, Warehouse

log = logging.getLogger(__name__)

TABLE_PROPERTIES = {"quality": "bronze", "layer": "raw"}

SERIES = Table(
    "bronze_series",
    "Lines of the landed series files, as they are written",
    TABLE_PROPERTIES,
)
POPULATION = Table(
    "bronze_population",
    "Records of the landed population documents, with every field",
    TABLE_PROPERTIES,
)
SERIES_LOAD_REPORT = Table(
    "series_load_report", "Which series files the last load took or refused, and why"
)
POPULATION_LOAD_REPORT = Table(
    "population_load_report", "Which documents the last load took or refused, and why"
)

# Expected series columns in source order, and not-null rules for each source's required fields.
SERIES_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
SERIES_RULES = {
    "has_required_columns": "series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL"
}
POPULATION_RULES = {"has_required_fields": "date IS NOT NULL AND value IS NOT NULL"}

POPULATION_COLUMNS = ("area_code", "date", "value", "country_id")


@dataclass(frozen=True)
class ValidatedLoad:
    """A validated load that is not yet written. ``report`` covers all files; ``rows`` covers only valid files."""

    table: Table
    report_table: Table
    report: DataFrame
    rows: DataFrame

    def store(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the bronze table and its load report, and return the stored rows."""
        observation = Observation()
        report = self.report.observe(observation, count("problem").alias("refused"))
        stored, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(self.table, self.rows),
            lambda: warehouse.replace(self.report_table, report),
        )
        if rejected_count := observation.get.get("refused"):
            log.warning(
                "%d files were refused; %s names them",
                rejected_count,
                warehouse.name_of(self.report_table),
            )
        return stored


def load_series(
    warehouse: Warehouse,
    landing: LandingFolder,
    pattern: str = DATA_FILE_GLOB,
    rules: Rules = SERIES_RULES,
) -> DataFrame:
    """Rebuild ``SERIES`` and its load report from the landed files matching ``pattern``."""
    return prepare_series_load(delimited.read_lines(landing, pattern), rules).store(
        warehouse
    )


def prepare_series_load(lines: DataFrame, rules: Rules = SERIES_RULES) -> ValidatedLoad:
    """Validate the lines of series files. Output rows have ``file_name`` and one column per header name."""
    lines = stage(
        with_series_columns(lines)
        .withColumn("fields", _fields_if_extra_columns())
        .drop("line_no"),
        "lines",
    )
    report = stage(_validate_series(lines, rules), "report")
    extra_columns = {
        to_column_name(name): name
        for name in column_names(report)
        if name not in SERIES_COLUMNS
    }
    rows = delimited.with_fields(
        exclude_rejected_files(lines.where(delimited.is_data_line()), report),
        extra_columns,
    )
    return ValidatedLoad(
        SERIES, SERIES_LOAD_REPORT, report, rows.drop("header", "fields")
    )


def validate_series_files(
    lines: DataFrame, rules: Rules = SERIES_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a load report with each file's ``header``, ``state``, ``problem`` and loaded ``row_count``."""
    return _validate_series(with_series_columns(lines), rules, keep)


def with_series_columns(lines: DataFrame) -> DataFrame:
    """Add the five expected columns to the lines of series files."""
    return delimited.with_fields(lines, {name: name for name in SERIES_COLUMNS})


def column_names(report: DataFrame) -> list[str]:
    """Return the expected header names, followed by any extra names found in the loaded files."""
    names = report.where(col("state") == "loaded").select(explode("header")).distinct()
    return [
        *SERIES_COLUMNS,
        *sorted(name for (name,) in names.collect() if name not in SERIES_COLUMNS),
    ]


def to_column_name(name: str) -> str:
    """Convert a header name to a table column name, avoiding reserved names."""
    return sanitize_column_name(
        name,
        taken=(BATCH_COLUMN, GENERATION_COLUMN, LOAD_COLUMN, *delimited.LINE_COLUMNS),
    )


def load_population(
    warehouse: Warehouse,
    landing: LandingFolder,
    pattern: str = API_DOCUMENT_GLOB,
    rules: Rules = POPULATION_RULES,
) -> DataFrame:
    """Rebuild ``POPULATION`` and its load report from the landed documents matching ``pattern``."""
    return prepare_population_load(landing.files(pattern), rules).store(warehouse)


def prepare_population_load(
    files: DataFrame, rules: Rules = POPULATION_RULES
) -> ValidatedLoad:
    """Parse and validate documents given as ``name`` and ``content`` columns.

    Output rows keep ``POPULATION_COLUMNS`` as raw strings, followed by all other fields with inferred types.
    """
    parsed = stage(documents.read_records(files), "records")
    report = stage(validate_documents(parsed, rules), "report")
    accepted = exclude_rejected_files(parsed.where(col("record").isNotNull()), report)
    schema = records.infer_record_schema(
        records.count_field_types(accepted), omit=("area_code", "date", "value")
    )
    rows = records.expand_records(accepted, schema, ["file_name", *POPULATION_COLUMNS])
    return ValidatedLoad(POPULATION, POPULATION_LOAD_REPORT, report, rows)


def validate_documents(parsed: DataFrame, rules: Rules = POPULATION_RULES) -> DataFrame:
    """Validate the output of ``read_records`` and return each file's ``state``, ``problem`` and ``row_count``."""
    return _build_load_report(
        parsed, ["problem"], col("record_no").isNotNull(), col("problem"), rules
    )


def exclude_rejected_files(df: DataFrame, report: DataFrame) -> DataFrame:
    """Drop rows whose ``file_name`` is rejected in the load report."""
    return df.join(
        report.where(col("state") == "refused").select("file_name"),
        "file_name",
        "left_anti",
    )


def _fields_if_extra_columns() -> Column:
    """Return ``fields``, emptied for files with the expected header since only extra columns need it later."""
    has_expected_header = col("header") == lit(list(SERIES_COLUMNS))
    return when(has_expected_header, F.slice("fields", 1, 0)).otherwise(col("fields"))


def _validate_series(
    lines: DataFrame, rules: Rules, keep: Sequence[str] = ()
) -> DataFrame:
    header_error = when(
        delimited.has_duplicate_columns(col("header")), "repeated_column"
    )
    return _build_load_report(
        lines, [*keep, "header"], delimited.is_data_line(), header_error, rules
    )


def _build_load_report(
    df: DataFrame,
    group_cols: Sequence[str],
    is_data: Column,
    file_error: Column,
    rules: Rules,
) -> DataFrame:
    """Aggregate by file and ``group_cols``. ``problem`` is ``file_error`` if set, else the first violated rule."""
    violations = (
        when(bool_or(is_data & is_violated(predicate)), name)
        for name, predicate in rules.items()
    )
    files = df.groupBy("file_name", *group_cols).agg(
        coalesce(file_error, *violations).alias("_problem"),
        count_if(is_data).alias("row_count"),
    )
    is_valid = col("_problem").isNull()
    status_columns = {
        "problem": col("_problem"),
        "state": when(is_valid, "loaded").otherwise("refused"),
        "row_count": when(is_valid, col("row_count")).otherwise(0),
    }
    return files.withColumns(status_columns).drop("_problem")
