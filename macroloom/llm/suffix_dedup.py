"""Remove all occurrences of long repeated byte strings using a distributed suffix array.

The array is sparse: it holds only suffixes that start at a shared anchor, each with the surrounding
bytes that its windows cover. Identical windows have their anchors at the same offset, so these
suffixes find every duplicate. Sampled splitters range-partition them into buckets by prefix, each
bucket is sorted by multikey quicksort, and windows that tie with a splitter are compared across
buckets.
"""

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, struct, when, xxhash64

from macroloom.llm.anchors import Passages, split_into_passages, find_shared_anchors
from macroloom.llm.arrays import coverage_mask, merged, offsets, find_segment_indices
from macroloom.llm.documents import KEY, KEY_SCHEMA, encode_documents, key_columns
from macroloom.llm.string_sort import SortedStrings
from macroloom.llm.texts import (
    SPANS_SCHEMA,
    Texts,
    ddl_to_arrow_schema,
    flatten_spans,
    coalesce_batches,
    map_texts,
    sliced,
    group_spans_by_text,
)
from macroloom.operators.ranking import number_rows
from macroloom.operators.skew import broadcast_if_small
from macroloom.storage.workspace import stage_as_parquet

_SAMPLES_PER_BUCKET = 32
_MAX_OVERFILL = 6
# ``before`` is stored reversed. Position breaks ties so splitters can separate identical suffixes.
_SUFFIX_SORT_COLUMNS = ["after", "before", *KEY, "start"]
# A span is covered by repeated strings of ``window`` bytes.
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start long, end long, window int"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    bucket_size: int = 40_000,
    max_splitters: int = 32_768,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts elsewhere.

    Matches may overlap or occur within one document, but never cross document boundaries. All
    occurrences are removed, including the first, so duplicate rows match each other. Nothing is
    removed from null, empty or shorter texts. For each row, returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans and the ``kept`` bytes; a span can split a multibyte character. Other
    columns are ignored, and empty input produces empty output.

    The maximal ``repeated`` spans follow the same rule with substrings of ``report_bytes``, which
    defaults to ``min_bytes``. A lower value also reports duplicates that are too short to remove.

    A task sorts about ``bucket_size`` suffixes at a time, however often one string is repeated.
    At most ``max_splitters`` splitters are broadcast, each smaller than twice ``min_bytes``. If the
    resulting ranges are too large, each is subpartitioned into several buckets by anchor.
    """
    window_sizes = _WindowSizes(
        min_bytes if report_bytes is None else report_bytes, min_bytes
    )
    if not 0 < window_sizes.short <= window_sizes.long:
        raise ValueError("report_bytes must be from 1 to min_bytes")

    def extract_passages(texts: Texts) -> tuple[Passages, np.ndarray]:
        passages = _build_passages(texts, window_sizes)
        return passages, passages.end - passages.start

    texts_df = encode_documents(docs, *key_columns())
    anchors_df = stage_as_parquet(
        find_shared_anchors(texts_df, extract_passages).drop("bytes"), "anchors"
    )
    num_anchors = anchors_df.count()
    num_splitters = min(num_anchors // bucket_size, max_splitters)
    splitters = (
        _sample_splitters(
            texts_df, anchors_df, window_sizes, num_splitters, num_anchors
        )
        if num_splitters
        else []
    )
    buckets_per_range = num_anchors // (bucket_size * (num_splitters + 1)) + 1
    partitioner_args = docs.sparkSession.sparkContext.broadcast(
        (splitters, buckets_per_range)
    )

    def assign_buckets(batch: pa.RecordBatch, texts: Texts) -> dict:
        return _partition_suffixes(
            batch, texts, window_sizes, _RangePartitioner(*partitioner_args.value)
        )

    output_schema = ddl_to_arrow_schema(f"{_SPAN_SCHEMA}, seam binary")

    def sort_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = coalesce_batches(batches, _MAX_OVERFILL * bucket_size * min_bytes)
        first_chunks = list(islice(chunks, 2))
        # An oversized bucket is sorted in chunks, so any window may have a match in another chunk.
        boundaries = (
            _RangePartitioner(*partitioner_args.value).borders(key[0].as_py())
            if len(first_chunks) == 1
            else None
        )
        for chunk in chain(first_chunks, chunks):
            for spans in _find_repeated_spans(chunk, boundaries, window_sizes):
                yield pa.record_batch(
                    {"seam": pa.nulls(len(spans["id"]))} | spans, output_schema
                )

    suffix_schema = f"bucket int, after binary, before binary, {_SPAN_SCHEMA}"
    suffixes_df = map_texts(
        _join_anchors(texts_df, anchors_df), assign_buckets, suffix_schema
    )
    partitioned_df = suffixes_df.repartitionById(
        _RangePartitioner(splitters, buckets_per_range).buckets, "bucket"
    )
    spans_df = partitioned_df.groupBy("bucket").applyInArrow(
        sort_bucket, f"{_SPAN_SCHEMA}, seam binary"
    )
    aggregations = _collect_spans(window_sizes.long).alias("removed"), _collect_spans(
        window_sizes.short
    ).alias("repeated")
    doc_spans_df = _resolve_boundary_spans(spans_df).groupBy(KEY).agg(*aggregations)
    schema = f"doc_id long, n_bytes long, removed {SPANS_SCHEMA}, kept binary, repeated {SPANS_SCHEMA}"
    return map_texts(texts_df.join(doc_spans_df, KEY, "left"), _cut_spans, schema)


class _RangePartitioner(NamedTuple):
    """Range partitioner that subdivides each range between ``splitters`` into ``parts`` buckets."""

    splitters: list[tuple]
    parts: int

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.parts

    def bucket(self, suffix: tuple, anchor: int) -> int:
        return bisect_right(self.splitters, suffix) * self.parts + anchor % self.parts

    def borders(self, bucket: int) -> list[bytes]:
        """Return the splitters adjacent to a bucket that separate suffixes with the same anchor."""
        range_index = bucket // self.parts
        return [
            after
            for after, *rest in self.splitters[
                max(range_index - 1, 0) : range_index + 1
            ]
            if rest
        ]


class _WindowSizes(NamedTuple):
    """Window sizes for reporting and for removal. Windows with the same start share an anchor."""

    short: int
    long: int

    @property
    def anchor_size(self) -> int:
        """Anchor length. Smaller anchors are sparser, so it shrinks to a quarter of the window."""
        return max(self.short - self.long // 2, ceil(self.short / 4))

    @property
    def reach(self) -> int:
        """Maximum number of bytes between the start of a window and its anchor."""
        return self.short - self.anchor_size


def _build_passages(texts: Texts, window_sizes: _WindowSizes) -> Passages:
    """Build passages for the short windows, extended to cover long windows with the same start."""
    passages = split_into_passages(
        texts.bytes,
        texts.bounds,
        texts.sizes,
        window_sizes.short,
        window_sizes.anchor_size,
    )
    text_ends = (texts.bounds[:-1] + texts.sizes)[passages.text]
    return passages._replace(
        end=np.minimum(passages.end + window_sizes.long - window_sizes.short, text_ends)
    )


def _group_anchors_by_document(anchors_df: DataFrame) -> DataFrame:
    return anchors_df.groupBy(KEY).agg(collect_list("anchor").alias("anchors"))


def _join_anchors(texts_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    return texts_df.join(_group_anchors_by_document(anchors_df), KEY)


def _sample_splitters(
    texts: DataFrame,
    anchors_df: DataFrame,
    window_sizes: _WindowSizes,
    num_splitters: int,
    num_anchors: int,
) -> list[tuple]:
    """Select up to ``num_splitters`` evenly spaced suffixes from a sample, as sort key tuples.

    A splitter is truncated to its anchor so that all suffixes with that anchor share a bucket. The
    full key is kept only if the previous splitter has the same anchor, which means that the anchor
    fills more than one bucket.
    """
    fraction = min(_SAMPLES_PER_BUCKET * (num_splitters + 1) / num_anchors, 1.0)
    sampled_anchors_df = broadcast_if_small(
        _group_anchors_by_document(anchors_df.sample(fraction, seed=0))
    )

    def sample_suffixes(batch: pa.RecordBatch, texts: Texts) -> dict:
        passages = _build_passages(texts, window_sizes)
        passages = passages.where(passages.has_anchor_in(batch["anchors"]))
        passage_lookup = {
            pair: i for i, pair in enumerate(zip(passages.text, passages.anchor))
        }
        anchor_lists = batch["anchors"].to_pylist()
        indices = [
            passage_lookup[text_index, anchor]
            for text_index, anchors in enumerate(anchor_lists)
            for anchor in anchors
        ]
        return dict(
            zip(
                _SUFFIX_SORT_COLUMNS,
                zip(
                    *_iter_anchor_suffixes(
                        batch, texts, passages.where(np.array(indices))
                    )
                ),
            )
        )

    schema = f"after binary, before binary, {KEY_SCHEMA}, start long"
    sample_df = stage_as_parquet(
        map_texts(texts.join(sampled_anchors_df, KEY), sample_suffixes, schema),
        "suffixes",
    )
    step = sample_df.count() // (num_splitters + 1) + 1
    quantiles_df = number_rows(sample_df, _SUFFIX_SORT_COLUMNS).where(
        col("place") % step == 0
    )
    splitters, previous_anchor = [], None
    for suffix in sorted(
        map(tuple, quantiles_df.select(_SUFFIX_SORT_COLUMNS).collect())
    ):
        anchor = suffix[0][: window_sizes.anchor_size]
        splitters.append(suffix if anchor == previous_anchor else (anchor,))
        previous_anchor = anchor
    return splitters


def _iter_anchor_suffixes(
    batch: pa.RecordBatch, texts: Texts, passages: Passages
) -> Iterator[tuple]:
    """Yield the suffix at each passage's anchor as a tuple of ``_SUFFIX_SORT_COLUMNS`` values."""
    keys = list(zip(*(batch[name].to_pylist() for name in KEY)))
    text_offsets = texts.bounds.tolist()
    data = texts.joined
    for text_index, start, end, anchor_start in zip(
        *(column.tolist() for column in passages[:4])
    ):
        yield data[anchor_start:end], data[start:anchor_start][::-1], *keys[
            text_index
        ], start - text_offsets[text_index]


def _partition_suffixes(
    batch: pa.RecordBatch,
    texts: Texts,
    window_sizes: _WindowSizes,
    partitioner: _RangePartitioner,
) -> dict:
    """Return a batch's distinct suffixes with their buckets, plus spans that need no sorting.

    Identical passages within the batch, as in periodic text, are known duplicates. Their spans are
    shuffled without their bytes, and one copy is still sorted so that other batches can match it.
    """
    passages = _build_passages(texts, window_sizes)
    passages = passages.where(passages.has_anchor_in(batch["anchors"]))
    first_seen = {}
    rows = []
    is_duplicate = np.zeros(len(passages.text), bool)
    for index, suffix in enumerate(_iter_anchor_suffixes(batch, texts, passages)):
        first_index = first_seen.setdefault(suffix[:2], index)
        if first_index == index:
            rows.append(
                (
                    partitioner.bucket(suffix, passages.anchor[index]),
                    *suffix,
                    None,
                    None,
                )
            )
        else:
            is_duplicate[first_index] = is_duplicate[index] = True
    for window_size in set(window_sizes):
        duplicates = passages.where(
            is_duplicate & (passages.end - passages.start >= window_size)
        )
        starts, ends = merged(duplicates.start, duplicates.end)
        for text_index, start, end in zip(
            find_segment_indices(texts.bounds, starts), starts, ends
        ):
            key = tuple(batch[name][text_index].as_py() for name in KEY)
            text_offset = texts.bounds[text_index]
            span = *key, start - text_offset, end - text_offset, window_size
            rows.append((hash(key) % partitioner.buckets, None, None, *span))
    column_names = ["bucket", *_SUFFIX_SORT_COLUMNS, "end", "window"]
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def _find_repeated_spans(
    rows: pa.RecordBatch, boundaries: list[bytes] | None, window_sizes: _WindowSizes
) -> Iterator[dict]:
    """Yield a bucket's repeated spans, and a digest of each window that ties with a boundary.

    A window that starts ``lookback`` bytes before its anchor equals another if both suffixes share
    an interval of the sorted array at the remaining depth, and their preceding bytes also match.
    If ``boundaries`` is None, every window gets a digest. Digests are salted with ``lookback`` so
    that a short window contained in two passages does not match itself.
    """
    confirmed_spans = rows.filter(rows["after"].is_null())
    yield {name: confirmed_spans[name] for name in (*KEY, "start", "end", "window")}
    rows = rows.filter(rows["after"].is_valid())
    after_bytes = rows["after"].to_pylist()
    before_bytes = rows["before"].to_pylist()
    sorted_after = SortedStrings(after_bytes, window_sizes.long)
    sorted_before = SortedStrings(before_bytes, window_sizes.reach)
    anchor_starts = rows["start"].to_numpy() + sorted_before.sizes
    boundary_prefix_lengths = np.full(
        len(rows), window_sizes.long if boundaries is None else 0
    )
    for boundary in boundaries or ():
        boundary_prefix_lengths = np.maximum(
            boundary_prefix_lengths, sorted_after.common_with(boundary)
        )

    def build_spans(
        indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
    ) -> dict:
        keys = {name: rows[name].take(indices) for name in KEY}
        return keys | {
            "start": starts,
            "end": ends,
            "window": np.full(len(indices), window_size),
        }

    for window_size in set(window_sizes):
        left_extents, right_extents = np.zeros((2, len(rows)), np.int64)
        for lookback in range(window_sizes.reach + 1):
            candidates = np.flatnonzero(
                (sorted_before.sizes >= lookback)
                & (sorted_after.sizes >= window_size - lookback)
            )
            class_ids = (
                sorted_after.classes(window_size - lookback)[candidates] * len(rows)
                + sorted_before.classes(lookback)[candidates]
            )
            distinct = np.unique_all(class_ids)
            duplicates = candidates[distinct.counts[distinct.inverse_indices] > 1]
            left_extents[duplicates], right_extents[duplicates] = lookback, np.maximum(
                right_extents[duplicates], window_size - lookback
            )
            representatives = candidates[distinct.indices]
            representatives = representatives[
                boundary_prefix_lengths[representatives] >= window_size - lookback
            ]
            if len(representatives):
                substrings = (
                    before_bytes[i][:lookback][::-1]
                    + after_bytes[i][: window_size - lookback]
                    for i in representatives
                )
                salt, starts = (
                    lookback.to_bytes(8),
                    anchor_starts[representatives] - lookback,
                )
                digests = [
                    blake2b(substring, digest_size=16, salt=salt).digest()
                    for substring in substrings
                ]
                yield build_spans(
                    representatives, starts, starts + window_size, window_size
                ) | {"seam": digests}
        matched_indices = np.flatnonzero(right_extents)
        yield build_spans(
            matched_indices,
            (anchor_starts - left_extents)[matched_indices],
            (anchor_starts + right_extents)[matched_indices],
            window_size,
        )


def _resolve_boundary_spans(spans_df: DataFrame) -> DataFrame:
    """Keep confirmed spans and boundary windows from multiple buckets. No bucket emits one twice."""
    null_key_salt = when(col("seam").isNull(), xxhash64(*KEY))
    bucket_count = count("*").over(Window.partitionBy("seam", null_key_salt))
    return spans_df.withColumn("buckets", bucket_count).where(
        "seam is null or buckets > 1"
    )


def _collect_spans(window_size: int) -> Column:
    return collect_list(when(col("window") == window_size, struct("start", "end")))


def _cut_spans(batch: pa.RecordBatch, texts: Texts) -> dict:
    starts, ends = merged(*flatten_spans(batch["removed"], texts.bounds))
    drop_mask = coverage_mask(starts, ends, len(texts.bytes))
    drop_mask[texts.bounds[1:] - 1] = True
    cumulative_removed = offsets(ends - starts)[np.searchsorted(starts, texts.bounds)]
    repeated_spans = merged(*flatten_spans(batch["repeated"], texts.bounds))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes,
        "removed": group_spans_by_text(starts, ends, texts.bounds),
        "kept": sliced(
            texts.bytes[~drop_mask], offsets(texts.sizes) - cumulative_removed
        ),
        "repeated": group_spans_by_text(*repeated_spans, texts.bounds),
    }
