"""Utilities for handling data skew, so that a hot key does not overload a single task.

The three joins return the same rows but suit different lookup tables:

``lookup_join``      any size; leaves broadcasting and skew to adaptive query execution (AQE)
``size_aware_join``  expected to be small; checks the size first to avoid shuffling the facts
``salted_join``      rows much wider than the fact rows; salts hot keys by frequency
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from macroloom.storage.workspace import checkpoint_frame

# Maximum number of rows per group to process in a single window task.
MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20
SALT_SHARE = 500
BUCKETS_PER_PARTITION = 4

RANGE_ID_COL = "_slice"
SEQUENCE_COL = "_sequence"


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key.

    AQE broadcasts the lookup table if it is small, and otherwise splits skewed fact partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a
    table just aggregated on the join key. The extra hash key forces a dedicated shuffle.
    """
    key_hash = {"_key_hash": _key_hash(fact_df, lookup_df, on)}
    joined = fact_df.withColumns(key_hash).join(
        lookup_df.withColumns(key_hash), [*key_hash, *on], how
    )
    return joined.drop(*key_hash)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    identity: str,
    share: int = SALT_SHARE,
    how: str = "left",
) -> DataFrame:
    """Join narrow fact rows to much wider lookup rows, such as packed series, salting hot keys.

    AQE detects skew from a join's input size, so it would miss a key with small input but very
    large output. Instead, fact rows are counted per key. A hot key's rows are hashed by
    ``identity`` into salt buckets, and its lookup rows are replicated to each bucket. The target
    bucket size is a fixed fraction of all fact rows, with a minimum of ``share`` rows.
    """
    on = list(on)
    key_counts = fact_df.dropna(subset=on).groupBy(on).count()
    # A hot key fills more than one bucket, so the bucket count bounds the size of the broadcast.
    rows_per_bucket = key_counts.agg(
        greatest(F.sum("count") / _num_buckets(fact_df), lit(share))
    ).scalar()
    salt_counts = key_counts.select(
        *on, ceil(col("count") / rows_per_bucket).alias("_salts")
    )
    hot_keys = broadcast(salt_counts.where(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    has_key = array_min(array(*map(isnotnull, on)))
    # Null join keys never match, but still need salting so they do not all land in one partition.
    salt = when(has_key, pmod(xxhash64(identity), num_salts)).otherwise(
        xxhash64(identity)
    )
    salted_facts = fact_df.join(hot_keys, on, "left").select(
        *fact_df.columns, salt.alias("_salt")
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated_lookup = lookup_df.join(hot_keys, on, "left").select(
        *lookup_df.columns, exploded_salts
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def size_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a lookup table that is expected to be small.

    The lookup table is broadcast if its estimated size is at most ``max_bytes``. Otherwise this
    falls back to a salted sort-merge join that replicates only the lookup rows of hot keys.
    """
    lookup_df = checkpoint_frame(lookup_df)
    if _estimate_size_bytes(lookup_df) <= max_bytes:
        return fact_df.join(broadcast(lookup_df), list(on), how)
    num_salts = _salt_count_by_frequency(fact_df, _key_hash(fact_df, lookup_df, on))
    # Include the partition ID in the hash so that even duplicate rows can get different salts.
    salted_facts = fact_df.withColumn(
        "_salt", pmod(F.hash(*fact_df.columns, spark_partition_id()), num_salts)
    )
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _key_hash(fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash join keys as their wider type, since equal numbers of different types hash differently."""
    key_schema = fact_df.select(*on).union(lookup_df.select(*on)).schema
    return xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))


def _num_buckets(fact_df: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(
        fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _salt_count_by_frequency(fact_df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salt buckets each row's key needs, rounded up to a power of two."""
    key_counts = fact_df.groupBy(key_hash.alias("key")).count()
    buckets_needed = (
        col("count") * _num_buckets(fact_df) / key_counts.agg(F.sum("count")).scalar()
    )
    # A hot key fills more than one bucket, so the bucket count bounds the number of keys collected.
    hot_keys = key_counts.select("key", ceil(log2(buckets_needed)).alias("bits")).where(
        "bits > 0"
    )
    num_salts = lit(1)
    for bits, keys in hot_keys.groupBy("bits").agg(collect_list("key")).collect():
        num_salts = when(key_hash.isin(keys), 1 << bits).otherwise(num_salts)
    return num_salts


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. This scans it, so it should be cheap to recompute."""
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def filter_to_batch_keys(df: DataFrame, batch_df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to the keys in the batch. A small batch is broadcast to avoid a shuffle."""
    return df.join(broadcast_if_small(batch_df.select(key_col)), key_col, "left_semi")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the JSON-serialised size of ``df`` as a rough estimate of its in-memory size."""
    return df.agg(zeroifnull(F.sum(octet_length(to_json(struct("*")))))).first()[0]


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark, dropping duplicates however late they arrive.

    Unlike batch queries, streaming queries do not deduplicate before the shuffle, so all copies of
    a row would land in one task. Each Arrow batch is deduplicated first to reduce that skew.
    """
    return deduplicate_arrow_batches(stream_df, stream_df.columns).dropDuplicates()


def deduplicate_arrow_batches(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key, by ``order_by``, within each Arrow batch. Does not shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = (
                batch.sort_by([(name, "ascending") for name in order_by])
                if order_by
                else batch
            )
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            last_indices = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "max")]
            )
            yield batch.take(last_indices["_row_max"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def split_hot_groups(
    df: DataFrame, group_keys_df: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot groups. The latter is None if no group exceeds ``max_rows``.

    Group sizes are counted from ``group_keys_df``, which must have only the grouping columns and
    roughly as many rows per group as ``df``, or more. It should be cheaper to compute than ``df``.
    """
    group_cols = group_keys_df.columns
    hot_keys = checkpoint_frame(
        group_keys_df.groupBy(group_cols)
        .count()
        .where(col("count") > max_rows)
        .select(group_cols)
    )
    size_bytes = _estimate_size_bytes(hot_keys)
    if size_bytes == 0:
        return df, None
    if size_bytes <= MAX_BROADCAST_BYTES:
        hot_keys = broadcast(hot_keys)
    return lookup_join(df, hot_keys, group_cols, "left_anti"), lookup_join(
        df, hot_keys, group_cols, "left_semi"
    )


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into similarly sized partitions, regardless of value distribution.

    Adds the partition ID and a sequence number that increases with ``order_by`` and is consecutive
    within each partition. Range boundaries are sampled, so the result is checkpointed to ensure
    that downstream stages and retried tasks see the same partitioning.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_frame(
        ordered.withColumns(
            {
                RANGE_ID_COL: spark_partition_id(),
                SEQUENCE_COL: monotonically_increasing_id(),
            }
        )
    )
