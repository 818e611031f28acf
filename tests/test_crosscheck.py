"""Check that every query with a SQL equivalent matches DuckDB on typical, edge-case and empty inputs."""

import importlib
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import quartermill
from quartermill.crosscheck import build_duckdb_sql
from quartermill.plans.forecasting import queries as forecasting
from quartermill.plans.models import queries as models
from quartermill.plans.quality import queries as quality
from quartermill.plans.upkeep import queries as upkeep
from quartermill.sources.inputs import SCHEMAS
from tests import awkward, feeds
from tests.compare import assert_matches_sql, assert_rows_equal

PACKAGE_DIR = Path(quartermill.__file__).parent


def find_query_for_sql(sql_file: Path):
    for path in sorted(
        sql_file.parent.glob("*.py"),
        key=lambda module_path: module_path.stem != "queries",
    ):
        module = importlib.import_module(
            ".".join(path.relative_to(PACKAGE_DIR.parent).with_suffix("").parts)
        )
        if hasattr(module, sql_file.stem):
            return getattr(module, sql_file.stem)
    raise AssertionError(f"{sql_file} belongs to no query")


QUERIES = [
    find_query_for_sql(path)
    for subpackage in ("plans", "streaming")
    for path in sorted(PACKAGE_DIR.glob(f"{subpackage}/**/*.sql"))
]


@pytest.fixture(scope="module")
def awkward_dir(spark, data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.make_rows_by_table().items():
        feeds.write_part_file(input_dir, table_name, rows)
        shutil.copyfile(
            Path(data_dir, f"{table_name}.parquet"),
            input_dir / f"{table_name}.parquet" / "usual.parquet",
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        feeds.write_part_file(input_dir, table_name, [])
    return str(input_dir)


@pytest.fixture(
    scope="module", params=["spark/data_dir", "strained/awkward_dir", "spark/empty_dir"]
)
def comparisons(request):
    """Run the comparisons for one dataset concurrently, since a single comparison leaves most cores idle."""
    session, input_dir = map(request.getfixturevalue, request.param.split("/"))

    def compare_with_duckdb(query):
        assert_matches_sql(
            query(session, input_dir), input_dir, build_duckdb_sql(query)
        )

    selected_queries = {
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(compare_with_duckdb, query)
            for query in QUERIES
            if query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_duckdb_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "job",
    [
        models.clipped_series_stats,
        models.series_trend_cycle,
        models.sector_quarter_effects,
        models.next_quarter_model,
        models.series_shape_clusters,
        models.revision_risk_model,
        forecasting.series_auto_forecast,
        quality.audit_sample,
        quality.approx_series_counts,
        quality.approx_value_quantiles,
        upkeep.compact_bronze,
        upkeep.cluster_silver,
    ],
)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, job):
    assert build_duckdb_sql(job) is None
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "expected",
    [[], [(1, 2.0)] * 2, [(1, 2.001)], [(2, 2.0)], [(1, None)], [(1, float("nan"))]],
)
def test_assert_rows_equal_detects_mismatches(expected):
    with pytest.raises(AssertionError):
        assert_rows_equal(pa.table({"key": [1], "value": [2.0]}), expected)
