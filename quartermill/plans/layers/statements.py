"""The three gold reports as Spark SQL with named parameters, for analysts who work in SQL.

Each statement returns the same rows as its counterpart in ``gold``. The parameters are the fields of
``ReportParams`` and the names of the two silver tables, ``series_table`` and ``population_table``.
"""

from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.layers.gold import (
    DEFAULT_PARAMS,
    ReportParams,
    materialize_area_records,
)

SERIES_VIEW = "clean_series"
POPULATION_VIEW = "clean_population"

RANGE_STATS = """
    FROM IDENTIFIER(:population_table)
    |> WHERE year BETWEEN :first_year AND :last_year
    |> AGGREGATE avg(population) AS mean_population, stddev_samp(population) AS stddev_population
"""

BEST_YEAR = """
    FROM IDENTIFIER(:series_table)
    |> WHERE array_contains(:periods, period)
    |> AGGREGATE round(sum(value), 6) AS total GROUP BY series_id, year
    |> AGGREGATE max_by(year, (total, -bigint(year))) AS best_year, max(total) AS total_value
       GROUP BY series_id
"""

SERIES_POPULATION = """
    FROM IDENTIFIER(:series_table)
    |> WHERE series_id = :series_id AND period = :period
    |> SELECT year, value AS productivity_value
    |> LEFT JOIN (
           SELECT year, population FROM IDENTIFIER(:population_table)
           WHERE :area_code IS NULL OR area_code = :area_code
       ) USING (year)
    |> ORDER BY year, productivity_value, population, spark_partition_id()
"""


def run(
    spark: SparkSession,
    statement: str,
    params: ReportParams = DEFAULT_PARAMS,
    series_table: str = SERIES_VIEW,
    population_table: str = POPULATION_VIEW,
) -> DataFrame:
    """Run a SQL statement against the named tables or views."""
    sql_args = asdict(params) | {
        "periods": list(params.periods),
        "series_table": series_table,
    }
    if statement != SERIES_POPULATION:
        return spark.sql(statement, sql_args | {"population_table": population_table})
    # Materialize the area's few records first so Spark plans the join using their actual size.
    area_view = f"area_{uuid4().hex}"
    materialize_area_records(
        spark.table(population_table), params.area_code
    ).createTempView(area_view)
    try:
        return spark.sql(statement, sql_args | {"population_table": area_view})
    finally:
        spark.catalog.dropTempView(area_view)
