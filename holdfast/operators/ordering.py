"""Running sums, row numbers and lag/lead values that scale to skewed groups.

A window partitioned by model or by customer sends each whole group to one task. Here the rows are
range-partitioned by the group keys and sort order together, so a large group can span several partitions
(``_slice``), and windows run within each partition. Values needed from other partitions are joined in from a
summary (``_carry``) with at most two rows per partition, because only the first and last group of a partition
can cross its boundaries. That bound makes the summaries safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from holdfast.runtime import cached, checkpointed

_SLICE = "_slice"
_SERIAL = "_serial"
_GROUP = "_group"
_CARRY = "_carry"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

NamedColumns = dict[str, str | Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups. Start with :meth:`sort`, chain steps, and finish with :attr:`rows`."""

    frame: DataFrame
    keys: Sequence[str]
    window: WindowSpec

    @classmethod
    def sort(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> OrderedGroups:
        """Sort each group of ``keys`` by ``order_by``, which must have no ties. Empty ``keys`` means one global group.

        Range boundaries are resampled whenever a plan runs. The input is cached so that sampling does not compute
        it twice, and the result is checkpointed so that later steps and retried tasks see the same partitions.
        """
        with cached(df):
            sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
                *keys, *order_by
            )
            indexed_df = sorted_df.withColumns(
                {_SLICE: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
            )
            return cls(
                checkpointed(indexed_df),
                keys,
                Window.partitionBy(_SLICE, *keys).orderBy(_SERIAL),
            )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, excluding internal columns."""
        return self.frame.drop(_SLICE, _SERIAL)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, frame=self.frame.where(condition))

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group, as a bigint."""
        return self._with_sums({name: lit(1)}, _CUMULATIVE_FRAME)

    def with_running_sums(self, **values: str | Column) -> OrderedGroups:
        """Add one column per keyword with the value's running sum within the group, including the current row."""
        return self._with_sums(values, _CUMULATIVE_FRAME)

    def with_totals(self, **values: str | Column) -> OrderedGroups:
        """Add one column per keyword with the value's sum over the whole group."""
        return self._with_sums(values, _UNBOUNDED_FRAME)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value``, or null for the first row of a group."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, or null for the last row of a group."""
        return self._with_neighbour(name, value, -1)

    def _with_sums(
        self, values: NamedColumns, frame_bounds: tuple[int, int]
    ) -> OrderedGroups:
        partial_sums = self.frame.groupBy(_SLICE, *self.keys).agg(
            *(F.sum(v).alias(n) for n, v in values.items())
        )
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        offset_cols = (
            (
                F.sum(name).over(group_window.rowsBetween(*frame_bounds)) - col(name)
            ).alias(name)
            for name in values
        )
        carry_df = self._with_group(partial_sums).select(
            _SLICE,
            _GROUP,
            struct(*offset_cols).alias(_CARRY),
            count("*")
            .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("slices"),
        )
        sum_cols = {
            name: F.sum(value).over(self.window.rowsBetween(*frame_bounds))
            + coalesce(col(_CARRY)[name], lit(0))
            for name, value in values.items()
        }
        return self._with_carries(
            carry_df.where(col("slices") > 1).drop("slices"), sum_cols
        )

    def _with_neighbour(self, name: str, value: Column, offset: int) -> OrderedGroups:
        boundary_agg = max_by if offset > 0 else min_by
        boundary_row = boundary_agg(struct(_GROUP, value.alias(_CARRY)), _SERIAL)
        boundary_df = (
            self._with_group(self.frame).groupBy(_SLICE).agg(boundary_row.alias("edge"))
        )
        carry_df = boundary_df.withColumn(
            "edge", lag("edge", offset).over(Window.orderBy(_SLICE))
        )
        has_local_neighbour = lag(_SERIAL, offset).over(self.window).isNotNull()
        neighbour_value = when(
            has_local_neighbour, lag(value, offset).over(self.window)
        ).otherwise(col(_CARRY))
        return self._with_carries(
            carry_df.select(_SLICE, "edge.*"), {name: neighbour_value}
        )

    def _with_carries(
        self, carry_df: DataFrame, columns: dict[str, Column]
    ) -> OrderedGroups:
        joined_df = self._with_group(self.frame).join(
            broadcast(carry_df), [_SLICE, _GROUP], "left"
        )
        return replace(self, frame=joined_df.withColumns(columns).drop(_GROUP, _CARRY))

    def _with_group(self, df: DataFrame) -> DataFrame:
        """Add the group keys as a single struct, which serves as a null-safe join key."""
        return df.withColumn(_GROUP, struct(*self.keys))
