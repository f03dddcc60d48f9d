"""Find candidate duplicates of long token windows, with no false negatives.

A window's anchor is its minimizer: the token n-gram in it with the smallest hash
(Roberts et al. 2004; Schleimer et al. 2003). Equal windows have the same anchor at the same offset,
so a window whose anchor occurs nowhere else is unique. Adjacent windows usually share an anchor,
so few hashes are shuffled, and only the text around repeated anchors needs an exact comparison.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from macroloom.llm.arrays import find_segment_indices, span_hashes
from macroloom.llm.documents import KEY, KEY_SCHEMA
from macroloom.llm.texts import Batches, Texts, coalesce_batches, iter_text_batches

_COMBINE_BYTES = 16 << 20
_POSITION_MASK = (1 << 32) - 1


class Passages(NamedTuple):
    """Token spans, each covering all consecutive windows that share one anchor."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> "Passages":
        """Select passages by boolean mask or index array."""
        return Passages(*(column[selector] for column in self))

    def has_anchor_in(self, anchor_lists: pa.Array) -> np.ndarray:
        """Return a boolean mask of the passages whose anchor is in any of ``anchor_lists``."""
        return np.isin(self.anchor, anchor_lists.flatten().to_numpy())


def split_into_passages(
    tokens: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> Passages:
    """Assign each window to one passage. Text i is ``lengths[i]`` tokens from ``offsets[i]``."""
    padded = np.pad(tokens, (0, window_size))
    hashes = span_hashes(padded, slice(-anchor_size), slice(anchor_size, None))
    min_pos = _sliding_argmin(hashes, window_size - anchor_size + 1)
    window_ends = offsets[:-1] + np.maximum(lengths - window_size + 1, 0)
    is_boundary = np.concatenate([[True], min_pos[1:] != min_pos[:-1]])
    is_boundary[offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    text_idx = find_segment_indices(offsets, bounds[:-1])
    passages = Passages(
        text_idx,
        starts,
        bounds[1:] + window_size - 1,
        min_pos[starts],
        hashes[min_pos[starts]],
    )
    return passages.where(starts < window_ends[text_idx])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the top 32 bits."""
    packed_min = hashes & ~_POSITION_MASK
    packed_min |= np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        current_width += step
    return packed_min & _POSITION_MASK


def find_shared_anchors(
    docs: DataFrame, split_fn: Callable[[Texts], tuple[Passages, np.ndarray]]
) -> DataFrame:
    """Return ``KEY``, ``anchor`` and ``bytes`` per document for anchors repeated in the corpus.

    ``split_fn`` returns the passages of a batch of texts and their sizes in bytes. Each task
    resolves local duplicates map-side, so only one row per anchor feeds the count across tasks.
    """

    def extract_anchors(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            passages, byte_sizes = split_fn(texts)
            keys = {name: batch[name].take(passages.text) for name in KEY}
            yield pa.record_batch(
                keys | {"anchor": passages.anchor, "bytes": byte_sizes}
            )

    def preaggregate_anchors(batches: Batches) -> Batches:
        return map(
            _combine_anchor_rows,
            coalesce_batches(extract_anchors(batches), _COMBINE_BYTES),
        )

    schema = f"{KEY_SCHEMA}, anchor long, bytes long, copies long"
    anchors_df = docs.select(*KEY, "text").mapInArrow(preaggregate_anchors, schema)
    salt = when(col("copies").isNull(), xxhash64(*KEY))
    copies = F.sum("copies").over(Window.partitionBy("anchor", salt))
    shared_df = anchors_df.withColumn("copies", copies).where(
        "copies is null or copies > 1"
    )
    return shared_df.drop("copies")


def _combine_anchor_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate by document and anchor. ``copies`` is null except on each anchor's first row."""
    rows = rows.take(np.argsort(rows["anchor"].to_numpy(), kind="stable"))

    def mark_run_starts(name: str) -> np.ndarray:
        values = rows[name].to_numpy()
        return np.diff(values, prepend=~values[:1]) != 0

    is_new_anchor = mark_run_starts("anchor")
    starts = np.flatnonzero(
        is_new_anchor | mark_run_starts("id") | mark_run_starts("variant")
    )
    copies = np.zeros(len(starts), np.int64)
    copies[is_new_anchor[starts]] = np.diff(
        np.flatnonzero(is_new_anchor), append=len(rows)
    )
    columns = {name: rows[name].take(starts) for name in (*KEY, "anchor")}
    columns["bytes"] = np.add.reduceat(rows["bytes"].to_numpy(), starts)
    return pa.record_batch(columns | {"copies": pa.array(copies, mask=copies == 0)})
