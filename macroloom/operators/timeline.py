"""Skew-tolerant window operations over the ordered rows of each key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from macroloom.operators.frames import union_by_name
from macroloom.operators.skew import (
    MAX_GROUP_ROWS,
    SEQUENCE_COL,
    RANGE_ID_COL,
    range_partition,
    split_hot_groups,
)

_CARRY_COL = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``.

    If ``sliced``, a key may span several range partitions. Windows are then evaluated per range,
    and one aggregate per range and key propagates the result across partition boundaries.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def where(self, condition: Column) -> Self:
        """Return a timeline filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, col_name: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the preceding rows."""
        return self._with(
            col_name,
            last(value, ignorenulls=True).over(_preceding_rows(self._within())),
            summary=max_by(value, when(value.isNotNull(), col(SEQUENCE_COL))),
            carry=last(_CARRY_COL, ignorenulls=True).over(
                _preceding_rows(self._across())
            ),
            combined=coalesce(col_name, _CARRY_COL),
        )

    def with_next(self, col_name: str, value: Column) -> Self:
        """Add the next row's ``value``, which must not be null."""
        return self._with(
            col_name,
            lead(value).over(self._within()),
            summary=min_by(value, SEQUENCE_COL),
            carry=lead(_CARRY_COL).over(self._across()),
            combined=coalesce(col_name, _CARRY_COL),
        )

    def with_number(self, col_name: str) -> Self:
        """Add a 1-based row number within each key."""
        return self._with(
            col_name,
            row_number().over(self._within()),
            summary=count("*"),
            carry=F.sum(_CARRY_COL).over(_preceding_rows(self._across())),
            combined=(col(col_name) + coalesce(_CARRY_COL, lit(0))).cast("int"),
        )

    def _within(self) -> WindowSpec:
        partition_cols = [RANGE_ID_COL, *self.key] if self.sliced else self.key
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(RANGE_ID_COL)

    def _with(
        self,
        col_name: str,
        window_expr: Column,
        summary: Column,
        carry: Column,
        combined: Column,
    ) -> Self:
        df = self.rows.withColumn(col_name, window_expr)
        if self.sliced:
            carry_df = (
                self.rows.groupBy(RANGE_ID_COL, *self.key)
                .agg(summary.alias(_CARRY_COL))
                .withColumn(_CARRY_COL, carry)
                .where(col(_CARRY_COL).isNotNull())
            )
            # Safe to broadcast: at most one key spans each boundary, so fewer rows than partitions.
            df = df.join(broadcast(carry_df), [RANGE_ID_COL, *self.key], "left")
            df = df.withColumn(col_name, combined).drop(_CARRY_COL)
        return replace(self, rows=df)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def apply_timeline_steps(
    timeline: Timeline,
    steps: Callable[[Timeline], Timeline],
    keys_df: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``steps``, using plain windows for regular keys and range partitioning for hot keys.

    Hot keys are detected from ``keys_df`` (see ``split_hot_groups``), which may contain only a
    subset of the key columns.
    """
    regular_df, hot_df = split_hot_groups(timeline.rows, keys_df, max_group_rows)
    parts = [replace(timeline, rows=regular_df)]
    if hot_df is not None:
        partitioned_df = range_partition(hot_df, [*timeline.key, *timeline.order])
        parts.append(replace(timeline, rows=partitioned_df, sliced=True))
    return union_by_name(
        steps(part).rows.drop(RANGE_ID_COL, SEQUENCE_COL) for part in parts
    )
