"""Group near-duplicates by SimHash fingerprint (Charikar 2002), using exact tiled comparisons.

An all-pairs comparison would be quadratic. Fingerprints within the Hamming radius differ in at most
``radius`` bit blocks (Manku et al. 2007), so tiles are compared only within cells: hash buckets
keyed on a subset of the blocks. There are no false negatives, because every pair within the radius
shares at least one cell.
"""

from collections.abc import Iterator
from itertools import combinations, count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from macroloom.llm.arrays import expand_ranges
from macroloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    encode_documents,
    key_columns,
    wrap_rows_with_key,
)
from macroloom.llm.texts import Texts, Words, map_texts
from macroloom.operators.components import find_component_roots
from macroloom.operators.skew import lookup_join, size_aware_join
from macroloom.storage.workspace import stage_as_parquet

_SEED = 42
_TILE = 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, cell_size: int = 2048
) -> DataFrame:
    """Transitively group texts whose fingerprints are within Hamming distance ``radius``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles; a tie leaves it unset. A text shorter than ``shingle_words`` is a
    single shingle. Null and empty texts have fingerprint zero, which is matched like any other.

    For each row, including duplicates, returns ``KEY``, ``doc_id``, ``fingerprint``,
    ``component_id`` (the smallest id in the group, or null if all are null) and ``leads`` (whether
    the row is the group's representative). Other columns are ignored, and empty input gives empty
    output. Each task compares at most roughly ``8 * cell_size`` fingerprints.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")

    def fingerprint_batch(batch: pa.RecordBatch, texts: Texts) -> dict:
        keys = {name: batch[name] for name in ("doc_id", *KEY)}
        return keys | {"fingerprint": _compute_fingerprints(texts, shingle_words)}

    schema = f"{KEY_SCHEMA}, doc_id long, fingerprint long"
    hashed_docs = stage_as_parquet(
        map_texts(encode_documents(docs, *key_columns()), fingerprint_batch, schema),
        "fingerprints",
    )
    min_key = F.min(struct(*KEY, "doc_id")).alias("first")
    nodes = stage_as_parquet(
        hashed_docs.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )
    roots = find_component_roots(
        find_near_duplicate_edges(nodes.select("fingerprint"), radius, cell_size)
    )
    components = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    representative_lookup = lookup_join(components, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    is_representative = (col("id") == col("leader.id")) & (
        col("variant") == col("leader.variant")
    )
    return lookup_join(hashed_docs, representative_lookup, ["fingerprint"]).select(
        *hashed_docs.columns,
        col("leader.doc_id").alias("component_id"),
        is_representative.alias("leads"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Exact
    duplicates are reduced to a single row.
    """
    representatives = (
        find_near_duplicate_groups(docs, **options).where("leads").select(KEY)
    )
    return (
        wrap_rows_with_key(docs)
        .dropDuplicates(KEY)
        .join(representatives, KEY, "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    words = Words(Texts([b" ".join(text.lower().split()) for text in texts.each]))
    shingle_widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = words.sizes - np.maximum(shingle_widths - 1, 0)
    first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    last_words = first_words + np.repeat(shingle_widths - 1, shingle_counts)
    data = words.texts.joined
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )
    # A per-text histogram of each hash byte gives the counts for eight bit positions at once.
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(is_set, bitorder="little").view("<i8")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Return (``larger``, ``smaller``) edges that span each group of distinct fingerprints.

    Skewed cells are split into slices, and each pair of slices is a separate task. A task emits
    at most one edge per fingerprint rather than every matching pair.
    """
    n_cells = max(ceil(fingerprints.count() / cell_size), 1)
    hashes = (
        xxhash64(col("fingerprint").bitwiseAND(mask))
        for mask in _build_block_masks(radius, n_cells)
    )
    cell_ids = [
        pmod(hashed, lit(n_cells)) + table_id * n_cells
        for table_id, hashed in enumerate(hashes)
    ]
    members = fingerprints.select("fingerprint", explode(array(cell_ids)).alias("cell"))
    slice_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / (4 * cell_size)).alias("slices")
    )
    n_slices = coalesce("slices", lit(1))
    replicated = size_aware_join(
        members, slice_counts.where("slices > 1"), ["cell"]
    ).select(
        *members.columns,
        pmod(xxhash64("fingerprint", "cell"), n_slices).alias("slice"),
        explode(sequence(lit(0), n_slices - 1)).alias("partner"),
    )
    slice_pair = {
        "low": least("slice", "partner"),
        "high": greatest("slice", "partner"),
    }

    def compare_tiles(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy()
        order = np.argsort(values)
        is_high_slice = table["slice"].to_numpy() > table["partner"].to_numpy()
        values, parents = values[order], np.arange(len(values))
        for left, right in find_pairs_within_radius(
            values, is_high_slice[order], radius
        ):
            _union_groups(parents, left, right)
        is_child = parents != np.arange(len(values))
        return pa.table(
            {"larger": values[is_child], "smaller": values[parents[is_child]]}
        )

    tasks = replicated.withColumns(slice_pair).groupBy("cell", *slice_pair)
    return tasks.applyInArrow(compare_tiles, "larger long, smaller long")


def _build_block_masks(radius: int, n_cells: int) -> list[int]:
    """Return all masks omitting ``radius`` blocks, using the fewest blocks to address all cells."""
    n_blocks = next(
        n for n in count(radius + 1) if 2 ** (64 * (n - radius) // n) >= n_cells
    )
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_pairs_within_radius(
    fingerprints: np.ndarray, is_high_slice: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within the Hamming radius, one pair of tiles at a time.

    If ``is_high_slice`` has any true entry, only cross-slice pairs are compared. Tiles are ordered
    by popcount, since fingerprints whose popcounts differ by more than the radius cannot match.
    """
    bits = fingerprints.view(np.uint64)
    popcounts = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(popcounts, kind="stable")
    low_tiles, high_tiles = (
        [indices[start : start + _TILE] for start in range(0, len(indices), _TILE)]
        for indices in (order[~is_high_slice[order]], order[is_high_slice[order]])
    )
    for tile_index, left in enumerate(low_tiles):
        for right in high_tiles or low_tiles[tile_index:]:
            if (
                max(
                    popcounts[right[0]] - popcounts[left[-1]],
                    popcounts[left[0]] - popcounts[right[-1]],
                )
                <= radius
            ):
                within_radius = (
                    np.bitwise_count(bits[left, None] ^ bits[right]) <= radius
                )
                rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
                yield left[rows], right[columns]


def _union_groups(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's groups in place, compressing all paths to the group's smallest index."""
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
