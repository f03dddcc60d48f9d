"""Remove duplicate word sequences by matching against suffix automata.

The reference set is the corpus itself, reduced to the earliest occurrence of each distinct passage
around a shared anchor. It is sharded by anchor, so each passage is matched against one automaton.
For a small reference set, the automata are broadcast and documents are matched map-side. For a
larger one, passages are shuffled to the tasks that build the automata. Both give the same result.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct, when, zeroifnull

from macroloom.llm.anchors import Passages, split_into_passages, find_shared_anchors
from macroloom.llm.arrays import (
    coverage_mask,
    merged,
    offsets,
    find_segment_indices,
    expand_ranges,
    find_true_runs,
    span_hashes,
)
from macroloom.llm.automaton import SuffixAutomaton
from macroloom.llm.documents import KEY, KEY_SCHEMA, encode_documents, key_columns
from macroloom.llm.texts import (
    SPANS_SCHEMA,
    Batches,
    Texts,
    Words,
    flatten_spans,
    coalesce_batches,
    map_texts,
    group_spans_by_text,
    iter_text_batches,
)
from macroloom.operators.skew import size_aware_join
from macroloom.storage.workspace import stage_as_parquet

_POSITION_COLUMNS = [*KEY, "start"]
_COMBINE_BYTES = 32 << 20

_Ranges = tuple[np.ndarray, np.ndarray]
# Returns the ranges of word positions in a batch where a shared window has its first occurrence.
_FirstWindowMatcher = Callable[[pa.RecordBatch, Words, pa.RecordBatch], _Ranges]


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_bytes: int = 2 << 20,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Null
    ids sort last, and different texts with the same id are ordered by hash; duplicate rows are not
    matched against each other. Nothing is removed from null, empty or shorter texts. For each row,
    returns ``doc_id``, ``n_words``, the maximal ``removed`` word spans, and the ``kept`` words
    joined by spaces. Other columns are ignored, and empty input produces empty output.

    Each automaton is built from at most roughly ``shard_bytes`` of passages and uses at most 100
    bytes per word. Automata are broadcast only if the passages total at most ``broadcast_bytes``.
    """

    def extract_passages(texts: Texts) -> tuple[Passages, np.ndarray]:
        words = Words(texts)
        passages = _build_passages(words, words.hashes(), min_words)
        return passages, words.ends[passages.end - 1] - words.starts[passages.start]

    texts_df = encode_documents(docs, *key_columns())
    anchors_df = _flag_hot_anchors(
        stage_as_parquet(find_shared_anchors(texts_df, extract_passages), "anchors"),
        shard_bytes,
    )
    worst_case_bytes = F.col("bytes") * when(F.col("crowded"), min_words).otherwise(1)
    total_bytes, max_total_bytes = anchors_df.agg(
        *(zeroifnull(F.sum(col)) for col in ("bytes", worst_case_bytes))
    ).first()
    partitioner = _WindowPartitioner(min_words, max(ceil(total_bytes / shard_bytes), 1))
    doc_anchors_df = anchors_df.groupBy(KEY).agg(
        collect_list("anchor").alias("anchors"),
        collect_list(when(F.col("crowded"), F.col("anchor"))).alias("crowded"),
    )
    references_df = _build_reference_passages(
        texts_df.join(doc_anchors_df, KEY), partitioner
    )
    annotated_df = texts_df.join(doc_anchors_df, KEY, "left")
    if max_total_bytes <= broadcast_bytes:
        return _remove_duplicate_windows(
            annotated_df,
            partitioner,
            _build_broadcast_matcher(references_df, min_words),
        )
    annotated_df = annotated_df.join(
        _match_within_shards(references_df, min_words), KEY, "left"
    )
    return _remove_duplicate_windows(
        annotated_df, partitioner, _read_precomputed_windows
    )


def _build_passages(words: Words, hashes: np.ndarray, window_size: int) -> Passages:
    return split_into_passages(
        hashes, words.bounds, words.sizes, window_size, ceil(window_size * 0.4)
    )


def _flag_hot_anchors(anchors_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Set ``crowded`` on hot anchors, whose passages alone could exceed the shard size."""
    flags_df = anchors_df.groupBy("anchor").agg(
        (F.sum("bytes") > shard_bytes).alias("crowded")
    )
    return size_aware_join(anchors_df, flags_df.where("crowded"), ["anchor"])


class _WindowPartitioner(NamedTuple):
    """Hash partitioner that assigns identical windows to the same shard."""

    window: int
    shards: int

    def passages(self, batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        """Return each shared-anchor passage's position, shard, words and batch offset ``at``.

        Passages at a hot anchor are split into individual windows, each partitioned by its own hash.
        ``route`` holds additional hash bits: passages with different values share no window.
        """
        hashes = words.hashes()
        passages = _build_passages(words, hashes, self.window)
        passages = passages.where(passages.has_anchor_in(batch["anchors"]))
        is_hot = passages.has_anchor_in(batch["crowded"])
        regular = passages.where(~is_hot)
        hot = passages.where(is_hot)
        hot_starts = expand_ranges(hot.start, hot.end - hot.start - self.window + 1)
        partition_hashes = np.concatenate(
            [regular.anchor, span_hashes(hashes, hot_starts, hot_starts + self.window)]
        )
        starts = np.concatenate([regular.start, hot_starts])
        ends = np.concatenate([regular.end, hot_starts + self.window])
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
        text_indices = find_segment_indices(words.bounds, starts)
        columns = {
            "start": starts - words.bounds[text_indices],
            "shard": (partition_hashes >> 16) % self.shards,
            "route": partition_hashes.astype(np.int16),
            "words": pa.array(
                [words.texts.joined[start:end] for start, end in byte_ranges],
                pa.binary(),
            ),
            "at": starts,
            "windows": ends - starts - self.window + 1,
        }
        return pa.record_batch(
            {name: batch[name].take(text_indices) for name in KEY} | columns
        )


def _build_reference_passages(
    annotated_df: DataFrame, partitioner: _WindowPartitioner
) -> DataFrame:
    """Return passages with their shards, deduplicated map-side to keep the earliest occurrence."""

    def iter_passages(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            yield partitioner.passages(batch, Words(texts)).drop_columns(
                ["at", "windows"]
            )

    def list_passages(batches: Batches) -> Batches:
        for batch in coalesce_batches(iter_passages(batches), _COMBINE_BYTES):
            yield _deduplicate_passages([batch]).sort_by("route")

    schema = f"{KEY_SCHEMA}, start long, shard long, route short, words binary"
    return annotated_df.mapInArrow(list_passages, schema)


def _deduplicate_passages(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Deduplicate incrementally, returning each passage's earliest occurrence in corpus order."""
    deduplicated = []
    for batch in batches:
        combined = pa.concat_batches([*deduplicated, batch]).sort_by(
            [(name, "ascending") for name in _POSITION_COLUMNS]
        )
        deduplicated = [
            combined.take(pc.index_in(combined["words"].unique(), combined["words"]))
        ]
    return deduplicated[0]


def _split_passage_words(passages: pa.RecordBatch) -> Words:
    return Words(Texts(passages["words"].to_pylist()))


def _build_automaton_index(references: pa.RecordBatch) -> dict[str, pa.Array]:
    """Build the automaton, vocabulary and position arrays for passages sorted in corpus order."""
    words = _split_passage_words(references)
    encoded = words.values().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
    )
    arrays = SuffixAutomaton.of(symbols.tolist())._asdict() | {
        "bounds": offsets(words.sizes + 1)
    }
    arrays |= {name: references[name].to_numpy() for name in _POSITION_COLUMNS}
    return {name: pa.array(array) for name, array in arrays.items()} | {
        "words": encoded.dictionary
    }


def _find_first_windows(
    shard: dict[str, pa.Array], passages: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return windows with no earlier match, as passage indices and ranges of starts within them."""
    automaton = SuffixAutomaton(
        *(shard[name].to_numpy() for name in SuffixAutomaton._fields)
    )
    words = _split_passage_words(passages)
    symbols = pc.index_in(words.values(), shard["words"]).fill_null(-1).to_numpy()
    match_lengths, first_end = automaton.matching_statistics(
        symbols, words.bounds, window_size
    )
    ends = np.flatnonzero(match_lengths == window_size)
    query_positions = _places(passages, words.bounds, ends)
    earliest_positions = _places(shard, shard["bounds"].to_numpy(), first_end[ends])
    first_starts = (
        ends[(query_positions == earliest_positions).all(axis=0)] - window_size + 1
    )
    # Pad each passage by one position so that ranges from adjacent passages are not merged.
    padded_starts = first_starts + find_segment_indices(words.bounds, first_starts)
    starts, ends = merged(padded_starts, padded_starts + 1)
    passage_offsets = offsets(words.sizes + 1)
    passage_indices = find_segment_indices(passage_offsets, starts)
    return (
        passage_indices,
        starts - passage_offsets[passage_indices],
        ends - passage_offsets[passage_indices],
    )


def _places(
    passages: pa.RecordBatch | dict, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Map word positions in concatenated passages to their positions in the corpus."""
    passage_indices = find_segment_indices(bounds, positions)
    corpus_positions = np.array(
        [passages[name].to_numpy()[passage_indices] for name in _POSITION_COLUMNS]
    )
    corpus_positions[-1] += positions - bounds[passage_indices]
    return corpus_positions


def _match_within_shards(references_df: DataFrame, window_size: int) -> DataFrame:
    """Match shard by shard, returning each document's first-occurrence start ranges as ``new``.

    Only the earliest copy of a passage can hold a window's first occurrence, so only it is matched.
    A passage with a unique ``route`` cannot match any other, so all of its windows are new.
    """

    def build_ranges(
        batch: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
    ) -> pa.RecordBatch:
        keys = {name: batch[name] for name in KEY}
        passage_offsets = batch["start"].to_numpy()
        return pa.record_batch(
            keys | {"start": passage_offsets + starts, "end": passage_offsets + ends}
        )

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _deduplicate_passages(batches)
        routes = np.unique_all(passages["route"].to_numpy())
        has_unique_route = routes.counts[routes.inverse_indices] == 1
        singletons = passages.filter(has_unique_route)
        candidates = passages.filter(~has_unique_route)
        yield build_ranges(
            singletons, 0, _split_passage_words(singletons).sizes - window_size + 1
        )
        passage_indices, starts, ends = _find_first_windows(
            _build_automaton_index(candidates), candidates, window_size
        )
        yield build_ranges(candidates.take(passage_indices), starts, ends)

    schema = f"{KEY_SCHEMA}, start long, end long"
    ranges_df = references_df.groupBy("shard").applyInArrow(match_shard, schema)
    return ranges_df.groupBy(KEY).agg(collect_list(struct("start", "end")).alias("new"))


def _read_precomputed_windows(
    docs: pa.RecordBatch, words: Words, _: pa.RecordBatch
) -> _Ranges:
    return flatten_spans(docs["new"], words.bounds)


def _build_broadcast_matcher(
    references_df: DataFrame, window_size: int
) -> _FirstWindowMatcher:
    """Build all automata on executors and broadcast them. The caller must check their size."""

    def index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _deduplicate_passages(batches)
        arrays = _build_automaton_index(passages).items()
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays
        }
        yield pa.record_batch({"shard": passages["shard"][:1]} | list_columns)

    numeric_fields = ", ".join(
        f"{name} array<long>"
        for name in (*SuffixAutomaton._fields, "bounds", *_POSITION_COLUMNS)
    )
    schema = f"shard long, {numeric_fields}, words array<binary>"
    index_table = (
        references_df.groupBy("shard").applyInArrow(index_shard, schema).toArrow()
    )
    broadcast_index = references_df.sparkSession.sparkContext.broadcast(index_table)

    def match_windows(
        _: pa.RecordBatch, words: Words, passages: pa.RecordBatch
    ) -> _Ranges:
        is_first = np.zeros(len(words), bool)
        for row in broadcast_index.value.to_struct_array():
            shard_passages = passages.filter(pc.equal(passages["shard"], row["shard"]))
            shard = {
                name: array.values for name, array in row.items() if name != "shard"
            }
            passage_indices, starts, ends = _find_first_windows(
                shard, shard_passages, window_size
            )
            is_first[
                expand_ranges(
                    shard_passages["at"].to_numpy()[passage_indices] + starts,
                    ends - starts,
                )
            ] = True
        return find_true_runs(is_first)

    return match_windows


def _remove_duplicate_windows(
    annotated_df: DataFrame,
    partitioner: _WindowPartitioner,
    matcher: _FirstWindowMatcher,
) -> DataFrame:
    """Remove the windows at shared anchors, except for their first occurrences."""

    def remove_words(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = Words(texts)
        passages = partitioner.passages(batch, words)
        passage_starts = passages["at"].to_numpy()
        is_shared = coverage_mask(
            passage_starts, passage_starts + passages["windows"].to_numpy(), len(words)
        )
        is_first = coverage_mask(*matcher(batch, words, passages), len(words))
        duplicate_starts = np.flatnonzero(is_shared & ~is_first)
        keep_mask = ~coverage_mask(
            duplicate_starts, duplicate_starts + partitioner.window, len(words)
        )
        retained_words = pa.ListArray.from_arrays(
            offsets(keep_mask)[words.bounds], words.values().filter(keep_mask)
        )
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_starts = duplicate_starts + find_segment_indices(
            words.bounds, duplicate_starts
        )
        spans = merged(padded_starts, padded_starts + partitioner.window)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.sizes,
            "removed": group_spans_by_text(*spans, offsets(words.sizes + 1)),
            "kept": pc.binary_join(retained_words, b" "),
        }

    schema = f"doc_id long, n_words long, removed {SPANS_SCHEMA}, kept binary"
    return map_texts(annotated_df, remove_words, schema).withColumn(
        "kept", F.col("kept").cast("string")
    )
