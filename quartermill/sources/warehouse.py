"""Named Parquet tables whose rows can be replaced while others read them.

Overwriting a Parquet table deletes its files first, so a job that fails leaves it empty. Here every
replacement is written to a new folder, and only then is the catalog pointed at it. An unpartitioned
table switches in one step; a partitioned one switches partition by partition, each of them whole.

Nothing is ever deleted: ``superseded`` lists what a retention job may remove. A table has one writer
at a time.
"""

import json
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartermill.operators.relational import upsert
from quartermill.sources import filesystem
from quartermill.sources.scratch import new_scratch_path

# (name, type) pairs, as returned by ``DataFrame.dtypes``.
Columns = list[tuple[str, str]]

# Column added by ``append`` to record which load wrote each row.
LOAD_COLUMN = "load_id"


@dataclass(frozen=True)
class Table:
    """Catalog metadata for a table. The schema comes from the data written to it.

    ``partition_by`` must name a non-null column of integers, dates or simple strings.
    """

    name: str
    comment: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None


@dataclass(frozen=True, kw_only=True)
class View(Table):
    """A SQL view, readable once its source ``tables`` exist. ``query`` references them with ``{name}`` placeholders."""

    query: str
    tables: Mapping[str, Table]


class Warehouse:
    """A catalog schema with tables stored under ``root``. The schema is created if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str, root: str):
        self.spark = spark
        self.schema = schema
        self.root = filesystem.qualify_path(spark, root)
        self._catalog_lock = threading.RLock()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark,
            f"quartermill_{uuid4().hex[:16]}",
            new_scratch_path(spark, "warehouse"),
        )

    def name_of(self, table: Table) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(table.name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written in this or an earlier session, re-registering it if needed."""
        with self._catalog_lock:
            return self._is_registered(table) or self._register_again(table)

    def read(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"table {self.name_of(table)} has not been written")
        return self.spark.read.table(self.name_of(table))

    def comment(self, table: Table) -> str:
        return self.spark.catalog.getTable(self.name_of(table)).description

    def properties(self, table: Table) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
        )

    def set_properties(self, table: Table, properties: Mapping[str, str]) -> None:
        self._alter(table, f"SET TBLPROPERTIES ({_format_properties(properties)})")

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as strings."""
        if not self.exists(table):
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        return [_parse_partition_value(row.partition) for row in partition_rows]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the updated table."""
        if table.partition_by:
            return self.replace_partitions(table, df, clear=self.partitions(table))
        folder = self._new_folder(table)
        df.write.parquet(folder)
        with self._catalog_lock:
            self._switch_table(table, df.dtypes, folder)
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, clear: Iterable = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and drop any other partitions listed in ``clear``."""
        existing_partitions = set(self.partitions(table))
        folder = self._new_folder(table)
        df.write.partitionBy(table.partition_by).parquet(folder)
        written_partitions = self._partition_folders(folder)
        partitions_to_drop = existing_partitions.intersection(
            map(str, clear)
        ).difference(written_partitions)
        for value in partitions_to_drop:
            # Leave an empty folder as a tombstone so a later session does not re-register the dropped partition.
            filesystem.make_folder(self.spark, f"{folder}/{table.partition_by}={value}")
        with self._catalog_lock:
            self._switch_partitions(table, df.dtypes, folder, written_partitions)
            if partitions_to_drop:
                self._require_external(table)
                self._alter(
                    table,
                    "DROP "
                    + ", ".join(
                        _partition(table, value) for value in partitions_to_drop
                    ),
                )
        return self.read(table)

    def append(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` idempotently, replacing any rows from a previous attempt with the same ``load_id``.

        Columns are matched by name. New columns are added to the table and are null for existing rows.
        """
        df = df.withColumn(LOAD_COLUMN, lit(load_id))
        if not self.exists(table):
            return self.replace(table, df)
        self._add_columns(table, df.dtypes)
        previous_attempt_df = self.read(table).where(col(LOAD_COLUMN) == load_id)
        if not previous_attempt_df.isEmpty():
            existing_df, affected_partitions = self._partitions_of(
                table, previous_attempt_df
            )
            self._rewrite(
                table,
                existing_df.where(~col(LOAD_COLUMN).eqNullSafe(load_id)),
                affected_partitions,
            )
        if table.partition_by:
            # New partitions are created under the table location, which must not contain files from dropped partitions.
            self._alter(
                table, f"SET LOCATION {_quote_literal(self._new_folder(table))}"
            )
        aligned_df = self.read(table).limit(0).unionByName(df, allowMissingColumns=True)
        aligned_df.write.insertInto(self.name_of(table))
        return self.read(table)

    def upsert(
        self, table: Table, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert ``updates_df`` on ``keys``, rewriting the partitions present in the updates.

        Best for large, infrequent updates. For small, frequent updates, see ``batches.MergedTable``.
        """
        if not self.exists(table):
            return self.replace(table, updates_df)
        existing_df, affected_partitions = self._partitions_of(table, updates_df)
        return self._rewrite(
            table, upsert(existing_df, updates_df, keys), affected_partitions
        )

    def define(self, view: View) -> None:
        """Create or update a view so it reflects the current schemas of its source tables."""
        query = view.query.format(
            **{name: self.name_of(table) for name, table in view.tables.items()}
        )
        with self._catalog_lock:
            if self._is_registered(view):
                self.spark.sql(f"ALTER VIEW {self.name_of(view)} AS {query}")
            else:
                self.spark.sql(
                    f"CREATE VIEW {self.name_of(view)} {_format_table_metadata(view)} AS {query}"
                )

    def superseded(self, table: Table) -> list[str]:
        """List the folders of completed writes that have been superseded and are no longer referenced by the table."""
        if not self.exists(table):
            return []
        active_folders = {
            path.rpartition("/")[0]
            for path in self._latest_partition_folders(table).values()
        }
        stale_folders = set(self._finished_folders(table)[:-1]) - active_folders
        # A job may have stopped after completing a write but before updating the catalog.
        referenced_segments = {
            segment for path in self._locations(table) for segment in path.split("/")
        }
        return sorted(
            folder
            for folder in stale_folders
            if folder.rpartition("/")[2] not in referenced_segments
        )

    def _locations(self, table: Table) -> list[str]:
        """Return the catalog location of the table, or of each partition, without listing files."""
        specs = (
            [_partition(table, value) for value in self.partitions(table)]
            if table.partition_by
            else [""]
        )
        metadata_dfs = (
            self.spark.sql(f"DESCRIBE EXTENDED {self.name_of(table)} {spec} AS JSON")
            for spec in specs
        )
        return [
            json.loads(metadata_df.first()[0])["location"]
            for metadata_df in metadata_dfs
        ]

    def _partitions_of(self, table: Table, df: DataFrame) -> tuple[DataFrame, list]:
        """Return the existing rows in the partitions affected by ``df``, along with the partition values."""
        if not table.partition_by:
            return self.read(table), []
        affected_partitions = [
            value for (value,) in df.select(table.partition_by).distinct().collect()
        ]
        return (
            self.read(table).where(col(table.partition_by).isin(affected_partitions)),
            affected_partitions,
        )

    def _rewrite(self, table: Table, df: DataFrame, partitions: Iterable) -> DataFrame:
        if table.partition_by:
            return self.replace_partitions(table, df, clear=partitions)
        return self.replace(table, df)

    def _new_folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"

    def _finished_folders(self, table: Table) -> list[str]:
        table_root = f"{self.root}/{table.name}"
        return [
            f"{table_root}/{marker.partition('/')[0]}"
            for marker in filesystem.glob_paths(self.spark, table_root, "*/_SUCCESS")
        ]

    def _latest_partition_folders(self, table: Table) -> dict[str, str]:
        table_root = f"{self.root}/{table.name}"
        finished = set(self._finished_folders(table))
        paths = (
            f"{table_root}/{path}".rpartition("/")
            for path in filesystem.glob_paths(self.spark, table_root, "*/*=*")
        )
        return {
            _parse_partition_value(name): f"{folder}/{name}"
            for folder, _, name in paths
            if folder in finished
        }

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = filesystem.list_subfolders(self.spark, folder)
        return {
            _parse_partition_value(name): f"{folder}/{name}"
            for name in names
            if "=" in name
        }

    def _is_registered(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def _register_again(self, table: Table) -> bool:
        """Register a view, or re-register a table missing from a catalog that has no persistent metastore."""
        if isinstance(table, View):
            if sources_exist := all(map(self.exists, table.tables.values())):
                self.define(table)
            return sources_exist
        folders = self._finished_folders(table)
        if not folders:
            return False
        if not table.partition_by:
            self._create(
                table,
                self.spark.read.parquet(folders[-1], mergeSchema=True).dtypes,
                folders[-1],
            )
            return True
        latest_paths = self._latest_partition_folders(table)
        non_empty_paths = {
            value: path
            for value, path in latest_paths.items()
            if not filesystem.is_empty(self.spark, path)
        }
        if non_empty_paths:
            path = next(iter(non_empty_paths.values()))
            partition_column = (
                self.spark.read.option("basePath", path.rpartition("/")[0])
                .parquet(path)
                .dtypes[-1]
            )
            columns = self.spark.read.parquet(
                *non_empty_paths.values(), mergeSchema=True
            ).dtypes
            self._switch_partitions(
                table, [*columns, partition_column], folders[-1], non_empty_paths
            )
        return bool(non_empty_paths)

    def _switch_table(self, table: Table, columns: Columns, location: str) -> None:
        if not self._is_registered(table):
            self._create(table, columns, location)
        elif set(self.read(table).dtypes) <= set(columns):
            self._add_columns(table, columns)
            self._alter(table, f"SET LOCATION {_quote_literal(location)}")
        else:
            # Spark cannot drop a column or change its type in a Parquet table, so recreate the table.
            self._require_external(table)
            updated_table = Table(
                table.name,
                table.comment,
                self.properties(table) | dict(table.properties),
            )
            self.spark.sql(f"DROP TABLE {self.name_of(table)}")
            self._create(updated_table, columns, location)

    def _switch_partitions(
        self, table: Table, columns: Columns, location: str, paths: Mapping[str, str]
    ) -> None:
        if self._is_registered(table):
            self._add_columns(table, columns)
        else:
            self._create(table, columns, location)
        existing_partitions = set(self.partitions(table))
        add_clauses = []
        for value, path in paths.items():
            if value in existing_partitions:
                self._alter(
                    table,
                    f"{_partition(table, value)} SET LOCATION {_quote_literal(path)}",
                )
            else:
                add_clauses.append(
                    f"{_partition(table, value)} LOCATION {_quote_literal(path)}"
                )
        if add_clauses:
            self._alter(table, "ADD " + " ".join(add_clauses))

    def _create(self, table: Table, columns: Columns, location: str) -> None:
        clauses = [
            _format_table_metadata(table),
            f"LOCATION {_quote_literal(location)}",
        ]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifier(table.partition_by)})")
        schema_ddl = _format_column_definitions(columns)
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({schema_ddl}) USING parquet {' '.join(clauses)}"
        )

    def _add_columns(self, table: Table, columns: Columns) -> None:
        existing_columns = set(self.read(table).columns)
        new_columns = [
            (name, dtype) for name, dtype in columns if name not in existing_columns
        ]
        if new_columns:
            self._alter(
                table, f"ADD COLUMNS ({_format_column_definitions(new_columns)})"
            )

    def _require_external(self, table: Table) -> None:
        if self.spark.catalog.getTable(self.name_of(table)).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name_of(table)} is a managed table, whose files a drop would delete"
            )

    def _alter(self, table: Table, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name_of(table)} {clause}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )


def _format_table_metadata(table: Table) -> str:
    properties = (
        f" TBLPROPERTIES ({_format_properties(table.properties)})"
        if table.properties
        else ""
    )
    return f"COMMENT {_quote_literal(table.comment)}{properties}"


def _format_column_definitions(columns: Columns) -> str:
    return ", ".join(f"{_quote_identifier(name)} {dtype}" for name, dtype in columns)


def _partition(table: Table, value: str) -> str:
    return (
        f"PARTITION ({_quote_identifier(table.partition_by)} = {_quote_literal(value)})"
    )


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
