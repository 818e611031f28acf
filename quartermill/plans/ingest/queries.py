"""Ingestion jobs that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.ingest import files, inventory, mirror, responses
from quartermill.plans.ingest.run import FAILURE_LOG, ingest
from quartermill.sources.inputs import read_input, restore_landing
from quartermill.sources.warehouse import LOAD_COLUMN, Warehouse


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract file names from the source's directory listing pages."""
    return files.extract_file_links(read_input(spark, data_dir, "listing_pages"))


def diff_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan downloads for remote files that are new or whose size is different or unknown."""
    return files.plan_downloads(
        read_input(spark, data_dir, "remote_files"),
        read_landing_manifest(spark, data_dir),
    )


def diff_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fetched and landed files by digest, detecting changes even when the size is the same."""
    fetched = read_input(spark, data_dir, "remote_files")
    landed = read_input(spark, data_dir, "landed_files")
    return mirror.compare_contents(
        mirror.with_digests(fetched), mirror.with_digests(landed)
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched files into a mirror table seeded with the landed files."""
    warehouse = Warehouse.scratch(spark)
    mirror.apply_changes(warehouse, read_input(spark, data_dir, "landed_files"))
    return mirror.apply_changes(warehouse, read_input(spark, data_dir, "remote_files"))


def sync_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the listed files to the landing folder, skipping those whose size is unchanged."""
    return files.sync_files(
        restore_landing(spark, data_dir), *read_server_snapshot(spark, data_dir)
    )


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a sync's downloaded, skipped and failed files per source directory."""
    return files.summarize_by_directory(
        *read_server_snapshot(spark, data_dir), read_landing_manifest(spark, data_dir)
    )


def withdrawn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landed data files that the server no longer lists, but that every refresh still reads."""
    return files.withdrawn_files(
        *read_server_snapshot(spark, data_dir), read_landing_manifest(spark, data_dir)
    )


def sync_api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's latest API response to the landing folder, skipping unchanged documents."""
    return responses.sync_documents(
        restore_landing(spark, data_dir), read_input(spark, data_dir, "api_responses")
    )


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both sources to one landing folder and return the outcome for each file in it."""
    api_responses = read_input(spark, data_dir, "api_responses")
    return ingest(
        spark,
        restore_landing(spark, data_dir).path,
        *read_server_snapshot(spark, data_dir),
        api_responses
    )


def ingest_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both sources and log why each page, file or document failed and whether an old copy stays in use."""
    warehouse = Warehouse.scratch(spark)
    api_responses = read_input(spark, data_dir, "api_responses")
    ingest(
        spark,
        restore_landing(spark, data_dir).path,
        *read_server_snapshot(spark, data_dir),
        api_responses,
        log_to=warehouse
    )
    return warehouse.read(FAILURE_LOG).drop(LOAD_COLUMN)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with their size and source, sorted by name."""
    return inventory.build_inventory(restore_landing(spark, data_dir).manifest())


def agg_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total size of the landed files."""
    return inventory.summarize_manifest(read_landing_manifest(spark, data_dir))


def decode_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the fetched files and report which would change size if re-encoded as UTF-8."""
    return files.decode_files(read_input(spark, data_dir, "remote_files"))


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the API responses so that equivalent JSON documents compare equal."""
    return responses.normalize_responses(read_input(spark, data_dir, "api_responses"))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the API response records to a table with an inferred schema and return a summary of its fields."""
    return responses.store_records(
        Warehouse.scratch(spark), read_input(spark, data_dir, "api_responses")
    )


def read_server_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the server's directory listing pages and remote files."""
    return read_input(spark, data_dir, "listing_pages"), read_input(
        spark, data_dir, "remote_files"
    )


def read_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of the landing snapshot."""
    return files.build_manifest(read_input(spark, data_dir, "landed_files"))
