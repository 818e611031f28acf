"""Refresh the seven bronze, silver and gold tables from the landing folder, one layer at a time."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from quartermill.functions.files import DATA_FILE_GLOB, API_DOCUMENT_GLOB
from quartermill.operators.relational import union_all
from quartermill.plans.layers import bronze, gold, silver
from quartermill.plans.layers.gold import DEFAULT_PARAMS, ReportParams
from quartermill.session import run_concurrently
from quartermill.sources import delimited
from quartermill.sources.landing import LandingFolder
from quartermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

DERIVED_TABLES = (
    silver.SERIES,
    silver.POPULATION,
    gold.RANGE_STATS,
    gold.BEST_YEAR,
    gold.SERIES_POPULATION,
)
TABLES = (bronze.SERIES, bronze.POPULATION, *DERIVED_TABLES)

_RUN_PROPERTY = "refreshed_by"
_FAIL_RULES = {
    bronze.SERIES.name: bronze.SERIES_RULES,
    bronze.POPULATION.name: bronze.POPULATION_RULES,
}


class RefreshAbortedError(Exception):
    """A strict refresh aborted before any write. ``unsound_files`` counts rejected files per bronze table."""

    def __init__(self, errors: Iterable[str], unsound_files: dict[str, int]):
        super().__init__(f"the refresh was aborted: {'; '.join(errors)}")
        self.unsound_files = unsound_files


@dataclass(frozen=True)
class RefreshRun:
    """A single pipeline run over a landing folder.

    An interrupted run is safe to retry. If it has a ``run_id``, such as the scheduler's date,
    a retry with the same id skips the tables that were already completed.

    Invalid files are rejected and the rest are loaded. In ``strict`` mode, an invalid file or a source with
    no files raises ``RefreshAbortedError`` before any table is written, preserving the previous results.
    """

    warehouse: Warehouse
    landing: LandingFolder
    asked: ReportParams = DEFAULT_PARAMS
    run_id: str | None = None
    data_files: str = DATA_FILE_GLOB
    documents: str = API_DOCUMENT_GLOB
    strict: bool = False

    def series(self) -> DataFrame:
        """Build the bronze, silver and gold series tables; return the best years."""
        return self._series(*self._raw_writers(bronze.SERIES))

    def population(self) -> DataFrame:
        """Build the bronze, silver and gold population tables; return the range statistics."""
        return self._population(*self._raw_writers(bronze.POPULATION))

    def everything(self) -> DataFrame:
        """Build all seven tables; return their row counts."""
        series_writer, population_writer = self._raw_writers(
            bronze.SERIES, bronze.POPULATION
        )
        run_concurrently(
            self.warehouse.spark,
            partial(self._series, series_writer),
            partial(self._population, population_writer),
        )
        silver_dfs = self.warehouse.read(silver.SERIES), self.warehouse.read(
            silver.POPULATION
        )
        self._build(
            gold.SERIES_POPULATION,
            gold.store_series_population,
            *silver_dfs,
            self.asked,
        )
        return count_table_rows(self.warehouse, TABLES)

    def _series(self, bronze_writer: Callable[[Warehouse], DataFrame]) -> DataFrame:
        silver_df = self._build(
            silver.SERIES,
            silver.store_series,
            self._build(bronze.SERIES, bronze_writer),
        )
        return self._build(gold.BEST_YEAR, gold.store_best_years, silver_df, self.asked)

    def _population(self, bronze_writer: Callable[[Warehouse], DataFrame]) -> DataFrame:
        silver_df = self._build(
            silver.POPULATION,
            silver.store_population,
            self._build(bronze.POPULATION, bronze_writer),
        )
        return self._build(
            gold.RANGE_STATS, gold.store_range_stats, silver_df, self.asked
        )

    def _raw_writers(self, *tables: Table) -> list[Callable[[Warehouse], DataFrame]]:
        """Return a writer per bronze table. Strict mode first reads and validates the files of all pending tables."""
        pending = [
            table for table in tables if self.strict and not self._is_finished(table)
        ]
        loads = run_concurrently(
            self.warehouse.spark, *(partial(self._read, table) for table in pending)
        )
        _require_valid_loads(loads)
        validated_loads = {load.table.name: load for load in loads}

        def write_table(table: Table, warehouse: Warehouse) -> DataFrame:
            return (validated_loads.get(table.name) or self._read(table)).store(
                warehouse
            )

        return [partial(write_table, table) for table in tables]

    def _read(self, table: Table) -> bronze.ValidatedLoad:
        if table == bronze.SERIES:
            return bronze.prepare_series_load(
                delimited.read_lines(self.landing, self.data_files)
            )
        return bronze.prepare_population_load(self.landing.files(self.documents))

    def _build(
        self, table: Table, writer: Callable[..., DataFrame], *inputs
    ) -> DataFrame:
        if self._is_finished(table):
            log.info("%s is already finished for run %s", table.name, self.run_id)
            return self.warehouse.read(table)
        written_df = writer(self.warehouse, *inputs)
        self.warehouse.set_properties(table, {_RUN_PROPERTY: self.run_id or ""})
        return written_df

    def _is_finished(self, table: Table) -> bool:
        if not self.run_id or not self.warehouse.exists(table):
            return False
        return self.warehouse.properties(table).get(_RUN_PROPERTY) == self.run_id


def refresh(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    root: str,
    params: ReportParams = DEFAULT_PARAMS,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all tables in ``schema``, stored under ``root``, and return their row counts. See ``RefreshRun``."""
    warehouse = Warehouse(spark, schema, root)
    landing = LandingFolder(spark, landing_path)
    return RefreshRun(warehouse, landing, params, run_id, strict=strict).everything()


def rebuild_from_raw(
    warehouse: Warehouse,
    raw_series: DataFrame,
    raw_population: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild silver and gold from rows that are already loaded; return the row counts of all layers."""
    series_df, population_df = run_concurrently(
        warehouse.spark,
        lambda: silver.store_series(warehouse, raw_series),
        lambda: silver.store_population(warehouse, raw_population),
    )
    run_concurrently(
        warehouse.spark,
        lambda: gold.store_range_stats(warehouse, population_df, params),
        lambda: gold.store_best_years(warehouse, series_df, params),
        lambda: gold.store_series_population(
            warehouse, series_df, population_df, params
        ),
    )
    return union_all(
        [
            _count_rows(raw_series, bronze.SERIES.name, "bronze"),
            _count_rows(raw_population, bronze.POPULATION.name, "bronze"),
            count_table_rows(warehouse, DERIVED_TABLES),
        ]
    )


def count_table_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``layer`` (the ``quality`` table property) and ``row_count`` for each table."""
    return union_all(
        _count_rows(
            warehouse.read(table), table.name, warehouse.properties(table)["quality"]
        )
        for table in tables
    )


def summarize_by_layer(row_counts: DataFrame) -> DataFrame:
    """Return table and row counts per layer, plus a grand total labelled ``total``."""
    totals = row_counts.rollup("layer").agg(
        count("*").cast("int").alias("table_count"),
        F.sum("row_count").alias("row_count"),
    )
    return totals.fillna({"layer": "total"})


def _require_valid_loads(loads: Iterable[bronze.ValidatedLoad]) -> None:
    errors, rejected_counts = [], {}
    first_rejected_expr = F.min(
        when(col("state") == "refused", struct("file_name", "problem"))
    )
    for load in loads:
        name = load.table.name
        file_count, rejected_counts[name], first_rejected = load.report.agg(
            count("*"), count("problem"), first_rejected_expr
        ).first()
        if not file_count:
            errors.append(f"no file has landed for {name}")
        elif first_rejected:
            summary = f"{rejected_counts[name]} of the {file_count} files for {name} fail {', '.join(_FAIL_RULES[name])}"
            errors.append(
                f"{summary}, such as {first_rejected.file_name} ({first_rejected.problem})"
            )
    if errors:
        raise RefreshAbortedError(errors, rejected_counts)


def _count_rows(df: DataFrame, table_name: str, layer: str) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
    )
