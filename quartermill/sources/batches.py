"""Incrementally loaded tables in which each batch writes only its own rows.

Each batch is a partition, which is overwritten if the batch is retried. Compaction merges the newest partitions
to keep the partition count bounded. Upserts are merge-on-read: a view returns the latest row for each key.

Each table partition holds at most one row per key, so stored rows are shuffled before they are sorted. Sorting
each split first would remove almost no duplicates, and would run in tasks that grow with the compression ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quartermill.operators.relational import latest
from quartermill.operators.skew import (
    estimate_size_bytes,
    fits_broadcast_by_estimate,
    get_initial_partitions,
    skew_join,
)
from quartermill.sources.warehouse import Table, View, Warehouse

BATCH_COLUMN = "batch_id"
# A partition is identified by its last batch ID and holds all batches since the previous partition.
GENERATION_COLUMN = "generation"

_KEYS_IN_FILTER = 100
# Large enough to cover a key stored in its own Parquet file.
_MAX_KEY_BYTES = 2**10


@dataclass(frozen=True)
class BatchedTable(Table):
    """A table of numbered batches stored in at most ``most_partitions`` partitions.

    If ``keys`` is set, each batch has one row per key. Compaction keeps the latest by ``order``, then by batch ID.
    """

    partition_by: str = GENERATION_COLUMN
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    most_partitions: int = 16

    def add(
        self, warehouse: Warehouse, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Write a batch, by default with the next ID, and return its rows. Only the latest batch can be retried."""
        generations = self.generations(warehouse)
        batch_id = max(generations, default=-1) + 1 if batch_id is None else batch_id
        if generations and batch_id < generations[-1]:
            raise ValueError(f"{self.name} already holds batches after {batch_id}")
        if (
            len(prior_generations := [gen for gen in generations if gen < batch_id])
            >= self.most_partitions
        ):
            self._fold(warehouse, _select_generations_to_compact(prior_generations))
        batch_df = rows.withColumns(
            dict.fromkeys((BATCH_COLUMN, GENERATION_COLUMN), lit(batch_id))
        )
        stored_df = warehouse.replace_partitions(self, batch_df, clear=[batch_id])
        return stored_df.where(col(GENERATION_COLUMN) == batch_id).drop(
            BATCH_COLUMN, GENERATION_COLUMN
        )

    def read(self, warehouse: Warehouse, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        rows = self._numbered(warehouse)
        return (
            rows if before is None else rows.where(col(BATCH_COLUMN) < before)
        ).drop(BATCH_COLUMN, GENERATION_COLUMN)

    def compact(self, warehouse: Warehouse) -> None:
        """Compact all partitions into one, except for the latest batch, which may still be retried."""
        if len(prior_generations := self.generations(warehouse)[:-1]) > 1:
            self._fold(warehouse, prior_generations)

    def generations(self, warehouse: Warehouse) -> list[int]:
        return sorted(map(int, warehouse.partitions(self)))

    def _numbered(self, warehouse: Warehouse) -> DataFrame:
        """Read each batch exactly once, even if an interrupted compaction left its source partitions behind."""
        gens = self.generations(warehouse)
        predicates = (
            (col(GENERATION_COLUMN) == gen) & (col(BATCH_COLUMN) > prev)
            for prev, gen in zip([-1, *gens], gens)
        )
        return warehouse.read(self).where(reduce(or_, predicates, lit(False)))

    def _fold(self, warehouse: Warehouse, run: Sequence[int]) -> None:
        rows = (
            self._numbered(warehouse)
            .where(col(GENERATION_COLUMN).isin(run))
            .withColumn(GENERATION_COLUMN, lit(run[-1]))
        )
        if self.keys:
            rows = latest(
                rows.repartition(*self.keys), self.keys, [*self.order, BATCH_COLUMN]
            )
        warehouse.replace_partitions(self, rows, run)


@dataclass(frozen=True, kw_only=True)
class MergedTable(View):
    """A merge-on-read view over ``changes`` with one row per key. Upsert cost scales with the batch size."""

    changes: BatchedTable

    @classmethod
    def of(
        cls,
        table: Table,
        keys: Sequence[str],
        order: Sequence[str] = (),
        shown: str = "true",
    ) -> "MergedTable":
        """Build a view of each key's latest row (by ``order``, then batch ID), omitted unless it matches ``shown``."""
        comment = f"The batches behind {table.name}"
        changes = BatchedTable(
            f"{table.name}_changes", comment, table.properties, keys=keys, order=order
        )
        newest_first = ", ".join(f"{name} DESC" for name in (*order, BATCH_COLUMN))
        key_columns = ", ".join(keys)
        query = f"""
            SELECT * EXCEPT (place, {BATCH_COLUMN}, {GENERATION_COLUMN})
            FROM (SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY {newest_first}) AS place
                  FROM (SELECT * FROM {{changes}} DISTRIBUTE BY {key_columns}))
            WHERE place = 1 AND ({shown})
        """
        sources = {"changes": changes}
        return cls(
            table.name,
            table.comment,
            table.properties,
            query=query,
            tables=sources,
            changes=changes,
        )

    def merge(
        self, warehouse: Warehouse, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Upsert a batch and return its stored rows.

        If ``order`` is set, batches may arrive out of order or be replayed. Otherwise, each must have one row per key.
        """
        keys = self.changes.keys
        order = self.changes.order
        stored_df = self.changes.add(
            warehouse, latest(rows, keys, order) if order else rows, batch_id
        )
        warehouse.define(self)
        return stored_df

    def rows_of(
        self,
        warehouse: Warehouse,
        lookup_keys: DataFrame | None,
        before: int | None = None,
        grouped_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest rows whose first key column is in ``lookup_keys``, including rows that the view omits.

        Unmatched rows are never shuffled. A short key list is pushed down to the scan, which can then skip most pages.
        ``lookup_keys`` should be materialized; pass ``None`` to return all keys without a lookup.
        If ``before`` is set, return the state prior to that batch, which must be the latest one.
        Callers that then form small groups on some key columns can pass them as ``grouped_by`` to avoid a shuffle.
        """
        rows = warehouse.read(self.changes)
        key = self.changes.keys[0]
        rows = rows if before is None else rows.where(col(GENERATION_COLUMN) < before)
        shuffle_keys = grouped_by or self.changes.keys
        order = self.changes.order
        if lookup_keys is None:
            # Keys are unique within a single partition, so the ordering columns need not be read in that case.
            order = order if len(self.changes.generations(warehouse)) > 1 else ()
            # Without an explicit count, AQE would coalesce partitions by size and give each task more of these narrow rows.
            rows = rows.repartition(
                get_initial_partitions(warehouse.spark), *shuffle_keys
            )
        elif (values := _collect_keys_if_small(lookup_keys.select(key))) is not None:
            rows = rows.where(col(key).isin(values)).repartition(*shuffle_keys)
        else:
            rows = skew_join(rows, lookup_keys, [key], "left_semi")
            # A key list too large to broadcast uses a shuffle join, which already co-locates each key's rows.
            rows = (
                rows.repartition(*shuffle_keys)
                if fits_broadcast_by_estimate(lookup_keys)
                else rows
            )
        return latest(rows, self.changes.keys, [*order, BATCH_COLUMN]).drop(
            BATCH_COLUMN, GENERATION_COLUMN
        )


def _collect_keys_if_small(keys: DataFrame) -> list | None:
    """Collect the keys if they fit in an IN filter, else return ``None``. Skip the read if they are too large on disk."""
    if estimate_size_bytes(keys) > _KEYS_IN_FILTER * _MAX_KEY_BYTES:
        return None
    values = [value for (value,) in keys.take(_KEYS_IN_FILTER + 1)]
    return values if len(values) <= _KEYS_IN_FILTER else None


def _select_generations_to_compact(generations: list[int]) -> list[int]:
    """Select the last two partitions, extending back while each holds no more batches than all later ones combined.

    This limits write amplification: each row is rewritten only a logarithmic number of times.
    """
    bounds = [-1, *generations]
    start = max(len(generations) - 2, 0)
    while start and bounds[start] - bounds[start - 1] <= bounds[-1] - bounds[start]:
        start -= 1
    return generations[start:]
