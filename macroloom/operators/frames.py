"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from any plan."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_columns``, with nulls sorting first.

    Uses an aggregate instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *order_columns)
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(struct(*order_columns, *other_columns)).alias("_winner")
    )
    return latest_df.select(*key_columns, "_winner.*").select(df.columns)
