"""Quality filters for repetition within a document, measured with a word-level suffix array."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.llm.arrays import (
    coverage_mask,
    offsets,
    find_segment_indices,
    segment_sums,
)
from macroloom.llm.documents import encode_documents
from macroloom.llm.texts import (
    SPANS_SCHEMA,
    Texts,
    Words,
    byte_lookup_table,
    map_texts,
    group_spans_by_text,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")


def measure_repetition(docs: DataFrame, *, min_repeat: int = 5) -> DataFrame:
    """Find the maximal repeated sequences of at least ``min_repeat`` words within each text.

    For each row, returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``repeats``
    (word spans), ``n_repeat_words`` and ``repeat_chars`` (counted over the union of those spans),
    and ``longest_repeat`` (in words). Occurrences may overlap, and the first one is included. All
    metrics are zero for null and empty texts. Each row is measured independently, including
    duplicates, and other columns are ignored.
    """

    def measure_batch(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = Words(texts)
        starts, ends = _find_maximal_repeats(words, min_repeat)
        repeat_mask = coverage_mask(starts, ends, len(words))
        longest_repeat = np.zeros(len(batch), np.int64)
        np.maximum.at(
            longest_repeat, find_segment_indices(words.bounds, starts), ends - starts
        )
        continuation_word_ids = find_segment_indices(
            words.starts, np.flatnonzero(texts.bytes & 0xC0 == 0x80)
        )
        char_counts = (
            words.ends
            - words.starts
            - np.bincount(continuation_word_ids, minlength=len(words))
        )
        symbol_offsets = np.flatnonzero(_SYMBOLS.take(texts.bytes))
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.sizes,
            "word_chars": segment_sums(char_counts, words.bounds),
            "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.bounds)),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts.each],
            "repeats": group_spans_by_text(starts, ends, words.bounds),
            "n_repeat_words": segment_sums(repeat_mask, words.bounds),
            "repeat_chars": segment_sums(char_counts * repeat_mask, words.bounds),
            "longest_repeat": longest_repeat,
        }

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        f"repeats {SPANS_SCHEMA}, n_repeat_words long, repeat_chars long, longest_repeat long"
    )
    return map_texts(encode_documents(docs), measure_batch, schema)


def flag_repetition(
    docs: DataFrame,
    *,
    min_repeat: int = 5,
    min_words: int = 10,
    max_percent: int = 20,
    max_longest: int = 200,
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags to the output of ``measure_repetition``.

    ``base_failed`` is true if a text has fewer than ``min_words`` words (including null and empty
    texts) or more than ``max_percent`` of its words in repeats. ``kept`` is true for the remaining
    texts whose repeats also cover at most ``max_percent`` of the word characters and are at most
    ``max_longest`` words long. A text exactly at a threshold passes.
    """
    is_too_short = col("n_words") < min_words
    base_failed = is_too_short | (
        100 * col("n_repeat_words") > max_percent * col("n_words")
    )
    within_char_limit = 100 * col("repeat_chars") <= max_percent * col("word_chars")
    is_kept = ~base_failed & within_char_limit & (col("longest_repeat") <= max_longest)
    metrics = measure_repetition(docs, min_repeat=min_repeat)
    return metrics.withColumns({"base_failed": base_failed, "kept": is_kept})


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_maximal_repeats(
    words: Words, min_repeat: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of repeats not contained in a longer repeat.

    The length of the longest repeat starting at a suffix is the depth of its innermost enclosing
    longest common prefix (LCP) interval. The repeat is maximal unless the one starting at the
    previous word covers it.
    """
    encoded = words.values().dictionary_encode()
    text_ids = words.text_numbers()
    # Give each text its own symbol range and end sentinel so repeats cannot cross text boundaries.
    symbols = text_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    with_sentinels = np.insert(
        symbols, words.bounds[1:], -1 - np.arange(len(words.sizes))
    )
    suffix_array, lcp = build_suffix_array(with_sentinels)
    repeat_lengths = np.empty(len(with_sentinels), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.insert(lcp, 0, 0))
    repeat_lengths = repeat_lengths[with_sentinels >= 0]
    starts = np.flatnonzero(
        (repeat_lengths >= min_repeat) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``symbols``. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    pending = suffix_array.copy()
    keys = symbols
    level_ranks = []
    while len(pending):
        key_order = np.argsort(keys)
        suffix_array[pending], keys = suffix_array[pending[key_order]], keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[pending]] = pending[is_boundary[:-1]][
            offsets(is_boundary[1:-1])
        ]
        level_ranks.append(rank.astype(np.int32))
        pending = pending[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            rank[suffix_array[pending]] << 32
            | rank[suffix_array[pending] + (1 << len(level_ranks) - 1)]
        )
    lcp = np.zeros(len(symbols) - 1, np.int64)
    tied = np.flatnonzero(np.diff(symbols[suffix_array]) == 0)
    left = suffix_array[tied]
    right = suffix_array[tied + 1]
    for level in reversed(range(len(level_ranks))):
        step = (level_ranks[level][left] == level_ranks[level][right]) * (1 << level)
        left, right = left + step, right + step
    lcp[tied] = left - suffix_array[tied]
    return suffix_array, lcp
