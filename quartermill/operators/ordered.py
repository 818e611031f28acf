"""Skew-tolerant window functions over ordered groups of any size.

A window sorts each group in one task, which fails when one group holds a third of a large table.
Groups with hot keys are therefore range-partitioned into consecutive slices. The window runs within each
slice, each slice is aggregated to one summary row, and a second window over the summaries computes the
carry from preceding or following slices. The result is identical to that of a regular window, which is
still used for all other keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    max_by,
    min_by,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from quartermill.operators.relational import union_all
from quartermill.operators.skew import find_hot_keys, is_hot_key
from quartermill.sources.scratch import stage

_LISTED_KEYS = 1_000
_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    light: DataFrame | None = None
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_copies: bool = False,
    ) -> "OrderedGroups":
        """Build from mostly small groups, slicing the hot keys detected by sampling.

        Set ``has_copies`` if the input may contain exact duplicates whose count does not matter.
        Range partitioning cannot split identical rows, so the sliced groups are deduplicated.
        """
        hot_key_hashes = find_hot_keys(df, keys, _LISTED_KEYS + 1)
        if not hot_key_hashes:
            return cls(keys, order, light=df)
        is_hot = (
            is_hot_key(keys, hot_key_hashes)
            if len(hot_key_hashes) <= _LISTED_KEYS
            else lit(True)
        )
        hot_df = df.where(is_hot).distinct() if has_copies else df.where(is_hot)
        return replace(cls.of_large(hot_df, keys, order), light=df.where(~is_hot))

    @classmethod
    def of_large(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Build from a few groups that all grow with the data, range-partitioning every group."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        # Range boundaries come from a random sample, so materialise the rows to keep them stable.
        return cls(keys, order, sliced=stage(partitioned_df, "slices"))

    def rows(self) -> DataFrame:
        return union_all(
            df.drop(_SLICE) for df in (self.light, self.sliced) if df is not None
        )

    def where(self, condition: Column) -> "OrderedGroups":
        unsliced_df, sliced_df = (
            None if df is None else df.where(condition)
            for df in (self.light, self.sliced)
        )
        return replace(self, light=unsliced_df, sliced=sliced_df)

    def with_running_sums(self, **columns: Column) -> "OrderedGroups":
        """Add the running sum of each non-null column, including the current row."""

        def sum_preceding(total_col: str, window: WindowSpec) -> Column:
            return F.sum(total_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._scan(
            columns,
            within=lambda value_col, window: F.sum(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=lambda value_col, _: F.sum(value_col),
            across=sum_preceding,
            combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        return self.with_running_sums(**{output_col: lit(1)})

    def with_previous(self, **columns: Column) -> "OrderedGroups":
        """Add the previous non-null value of each column."""
        return self._with_neighbour(columns, "lag", max_by)

    def with_next(self, **columns: Column) -> "OrderedGroups":
        """Add the next non-null value of each column."""
        return self._with_neighbour(columns, "lead", min_by)

    def with_recent(self, n: int, **columns: Column) -> "OrderedGroups":
        """Add an array of each non-null column's values from the preceding ``n`` rows, oldest first."""

        def collect_preceding(value_col: str, window: WindowSpec) -> Column:
            return collect_list(value_col).over(window.rowsBetween(-n, -1))

        def take_tail(values: Column) -> Column:
            return reverse(F.slice(reverse(values), 1, n))

        def get_slice_tail(value_col: str, preceding_col: str) -> Column:
            return max_by(
                take_tail(array_append(preceding_col, col(value_col))),
                struct(*self.order),
            )

        return self._scan(
            columns,
            within=collect_preceding,
            summary=get_slice_tail,
            across=lambda tail_col, window: flatten(
                collect_preceding(tail_col, window)
            ),
            combine=lambda local_values, carry: take_tail(concat(carry, local_values)),
        )

    def changes_of(self, column: str) -> "OrderedGroups":
        """Keep each group's first row and every row whose non-null ``column`` differs from the previous row's."""
        lagged = self.with_previous(_before=col(column))
        changes = lagged.where(~col(column).eqNullSafe(col("_before")))
        # Materialise the sliced rows: each downstream step reads them twice and would recompute this one each time.
        return (
            changes
            if changes.sliced is None
            else replace(changes, sliced=stage(changes.sliced, "changes"))
        )

    def _with_neighbour(
        self, columns: Mapping[str, Column], offset_func: str, boundary_agg: Callable
    ) -> "OrderedGroups":
        def get_adjacent_value(value_col: str, window: WindowSpec) -> Column:
            return expr(f"{offset_func}({value_col}) IGNORE NULLS").over(window)

        return self._scan(
            columns,
            within=get_adjacent_value,
            summary=lambda value_col, _: boundary_agg(
                value_col, when(col(value_col).isNotNull(), struct(*self.order))
            ),
            across=get_adjacent_value,
            combine=coalesce,
        )

    def _scan(
        self,
        columns: Mapping[str, Column],
        within: Callable[[str, WindowSpec], Column],
        summary: Callable[[str, str], Column],
        across: Callable[[str, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Apply a window function to each of ``columns`` and add the results.

        ``within`` is the window function. ``summary`` aggregates a slice's values and local results,
        ``across`` is a window function over the summaries that computes each slice's carry, and
        ``combine`` merges the local result with the carry.
        """
        value_cols = {name: f"_value_{name}" for name in columns}
        carry_cols = {name: f"_carry_{name}" for name in columns}

        def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            df = df.withColumns(
                {value_cols[name]: column for name, column in columns.items()}
            )
            return df.withColumns(
                {name: within(value_cols[name], window) for name in columns}
            )

        unsliced_df = sliced_df = None
        if self.light is not None:
            unsliced_df = apply_window(self.light, self.keys).drop(*value_cols.values())
        if self.sliced is not None:
            slice_keys = [*self.keys, _SLICE]
            windowed_df = apply_window(self.sliced, slice_keys)
            summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
            carry_df = (
                windowed_df.groupBy(*slice_keys)
                .agg(
                    *(
                        summary(value_cols[name], name).alias(carry_cols[name])
                        for name in columns
                    )
                )
                .withColumns(
                    {
                        carry_col: across(carry_col, summary_window)
                        for carry_col in carry_cols.values()
                    }
                )
            )
            # Every row has a matching summary, but a left join stops Spark from broadcasting the large side.
            sliced_df = (
                windowed_df.join(carry_df, slice_keys, "left")
                .withColumns(
                    {
                        name: combine(col(name), col(carry_cols[name]))
                        for name in columns
                    }
                )
                .drop(*value_cols.values(), *carry_cols.values())
            )
        return replace(self, light=unsliced_df, sliced=sliced_df)
