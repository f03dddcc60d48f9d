"""Exact ranking within groups of any size, without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get

from macroloom.functions.literals import nested_literal
from macroloom.operators.skew import (
    MAX_GROUP_ROWS,
    SEQUENCE_COL,
    RANGE_ID_COL,
    lookup_join,
    size_aware_join,
    range_partition,
    split_hot_groups,
)


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``place``. Collects only one summary row per partition."""
    partitioned = range_partition(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy(RANGE_ID_COL).agg(F.min(SEQUENCE_COL), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][RANGE_ID_COL] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_sequence, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_sequence
        next_row_number += row_count
    row_number = col(SEQUENCE_COL) + get(
        nested_literal(offsets, "array<bigint>"), RANGE_ID_COL
    )
    return partitioned.select(*df.columns, row_number.alias("place"))


def number_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place`` (1-based row number per group) and ``group_size``. Suits a few large groups."""
    numbered = number_rows(df, [*group_cols, *order_by])
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("place").alias("_first_place"), count("*").alias("group_size")
    )
    row_number = col("place") - col("_first_place") + 1
    joined = size_aware_join(numbered, group_stats, group_cols)
    return joined.select(*df.columns, row_number.alias("place"), "group_size")


def rank_descending(
    df: DataFrame,
    group_keys_df: DataFrame,
    measure_col: str,
    id_cols: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``place``, the rank within each group by descending ``measure_col``, as in SQL RANK.

    Intended for many groups, a few of which may be very large. See ``split_hot_groups`` for
    ``group_keys_df``. ``id_cols`` uniquely identify rows within a group, so that even a large
    number of ties can be spread across partitions.
    """
    group_cols = group_keys_df.columns
    regular_df, hot_df = split_hot_groups(df, group_keys_df, max_group_rows)
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure_col)))
    ranked = regular_df.withColumn("place", rank.cast("long"))
    if hot_df is not None:
        numbered = number_within(hot_df, group_cols, [desc(measure_col), *id_cols])
        ranks_by_value = numbered.groupBy(*group_cols, measure_col).agg(
            F.min("place").alias("place")
        )
        ranked = ranked.unionByName(
            lookup_join(
                numbered.select(df.columns), ranks_by_value, [*group_cols, measure_col]
            )
        )
    return ranked.select(*df.columns, "place")
