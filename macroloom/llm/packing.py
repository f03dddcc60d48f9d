"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Each task packs its own partition without a shuffle. Nearly full sequences are final. Underfilled
sequences are treated as single items and repacked by best fit in progressively fewer groups.
"""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from macroloom.llm.texts import Batches, coalesce_batches
from macroloom.llm.tokens import (
    CHUNK_BYTES,
    PIECES_SCHEMA,
    make_partition_tokenizer,
    sanitize_texts,
)
from macroloom.storage.workspace import stage_as_parquet

_TASK_BYTES = 16 << 20
_PLACEMENT_SCHEMA = "sequence_id long, offset long, used long"


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    chunk_bytes: int = CHUNK_BYTES,
    **options: float,
) -> DataFrame:
    """Like ``pack_sequences(tokenize_documents(docs))``, with one Python worker per task, not two."""
    tokenize = make_partition_tokenizer(tokenizer_file, capacity, end_id, chunk_bytes)

    def tokenize_and_pack(batches: Batches) -> Batches:
        return _pack_partition(tokenize(batches), capacity)

    packed = sanitize_texts(docs).mapInArrow(
        tokenize_and_pack, f"piece struct<{PIECES_SCHEMA}>, {_PLACEMENT_SCHEMA}"
    )
    return _merge_underfilled_sequences(packed, capacity, **options)


def pack_sequences(
    pieces: DataFrame, *, capacity: int = 1024, **options: float
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows
    are packed like any others, and ties in length follow input order. Empty input gives empty
    output. A length that is null or outside 1 to ``capacity`` raises an error.

    Sequences filled below ``min_fill`` (0.99) are repacked at the next level, which has ``fan_in``
    (16) times fewer groups, subject to a limit of ``group_size`` (500,000) items per group. Packing
    stops when one group remains or the number of groups no longer decreases.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = f"{pieces.select(struct('*').alias('piece')).schema.toDDL()}, {_PLACEMENT_SCHEMA}"
    packed = pieces.mapInArrow(
        lambda batches: _pack_partition(batches, capacity), schema
    )
    return _merge_underfilled_sequences(packed, capacity, **options)


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    metadata = (
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), *metadata)
    )


def _pack_partition(batches: Batches, capacity: int) -> Batches:
    """Pack one partition's pieces, assigning ids from a range unique to that partition."""
    next_id = TaskContext.get().partitionId() << 33
    for pieces in coalesce_batches(batches, _TASK_BYTES):
        item_ids = np.arange(next_id, next_id + len(pieces))
        next_id = next_id + len(pieces)
        items = pa.table({"item": item_ids, "length": pieces["length"].fill_null(0)})
        yield pa.record_batch(
            {"piece": pieces.to_struct_array()} | _compute_placements(items, capacity)
        )


def _merge_underfilled_sequences(
    packed: DataFrame,
    capacity: int,
    *,
    min_fill: float = 0.99,
    fan_in: int = 16,
    group_size: int = 500_000,
) -> DataFrame:
    """Repack underfilled sequences level by level and update their pieces' placements."""
    packed = stage_as_parquet(packed, "pieces")
    is_underfilled = col("used") < capacity * min_fill
    level = packed
    mappings = []
    num_groups = len(packed.inputFiles())
    while num_groups > 1 or not mappings:
        items = level.where(is_underfilled & (col("offset") == 0))
        next_groups = max(
            ceil(num_groups / fan_in), ceil(items.count() / group_size), 1
        )
        if mappings and next_groups >= num_groups:
            break
        level = stage_as_parquet(
            _repack_sequences(items, next_groups, capacity), "sequences"
        )
        num_groups = next_groups
        mappings.append(level)
    mapping = mappings.pop()
    while mappings:
        mapping = _remap_placements(mappings.pop(), mapping)
    merged = packed.where(~is_underfilled).unionByName(
        _remap_placements(packed.where(is_underfilled), mapping)
    )
    return merged.select("piece.*", "sequence_id", "offset")


def _repack_sequences(
    underfilled: DataFrame, num_groups: int, capacity: int
) -> DataFrame:
    """Hash sequences into ``num_groups`` groups and pack them as single items within each group."""

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        return pa.table({"item": items["item"]} | _compute_placements(items, capacity))

    items = underfilled.select(
        pmod(xxhash64("sequence_id"), lit(num_groups)).alias("group"),
        col("sequence_id").alias("item"),
        col("used").alias("length"),
    )
    return items.groupBy("group").applyInArrow(
        pack_group, f"item long, {_PLACEMENT_SCHEMA}"
    )


def _remap_placements(packed: DataFrame, parents: DataFrame) -> DataFrame:
    """Update ``sequence_id`` and ``offset`` for sequences repacked into a parent sequence."""
    mapping = parents.select("item", "sequence_id", "offset").toDF(
        "sequence_id", "parent", "shift"
    )
    updates = {
        "sequence_id": coalesce("parent", "sequence_id"),
        "offset": col("offset") + zeroifnull("shift"),
    }
    return (
        packed.join(mapping, "sequence_id", "left")
        .withColumns(updates)
        .select(packed.columns)
    )


def _compute_placements(items: pa.Table, capacity: int) -> dict[str, np.ndarray]:
    """Compute each item's placement. A sequence takes the id of its first item."""
    lengths = items["length"].to_numpy()
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths.tolist(), capacity)
    used = np.bincount(bins, lengths).astype(np.int64)
    return {
        "sequence_id": items["item"].to_numpy()[bins],
        "offset": offsets,
        "used": used[bins],
    }


def best_fit_decreasing(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the bin where it leaves the least free space.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    # Bit r of ``free_mask`` is set if any bin has a remaining capacity of exactly r.
    bins_by_free_space = defaultdict(list)
    free_mask = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        bin_id = item
        free_space = capacity
        if fit_mask := free_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_mask |= 1 << free_space - length
    return bins, offsets
