"""Test within-document repetition metrics against brute-force n-gram counts."""

import random
from collections import Counter

from macroloom.llm.repetition import flag_repetition, measure_repetition
from tests.llm.corpus import (
    frame,
    edge_case_rows,
    generate_text,
    sorted_rows,
    split_words,
)


def find_repeated_ngram_starts(words: list[str], size: int) -> list[int]:
    ngrams = list(zip(*(words[n:] for n in range(size))))
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def compute_repetition_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated = {
        start + n for start in find_repeated_ngram_starts(words, 5) for n in range(5)
    }
    longest_repeat = 5 * bool(repeated)
    while longest_repeat and find_repeated_ngram_starts(words, longest_repeat + 1):
        longest_repeat += 1
    return (
        *(len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>"))),
        *(
            len(lines) - len(set(lines)),
            len(repeated),
            sum(len(words[n]) for n in repeated),
        ),
        longest_repeat,
    )


def test_metrics_match_brute_force_ngram_counts(spark):
    rng = random.Random(4)
    fragments = ["a ", "a\n", "é* ", "\n", "\r\n", " <b>\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(400)
    ] + edge_case_rows()
    result = measure_repetition(frame(spark, rows)).drop("repeats").collect()
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *compute_repetition_metrics(text)) for doc_id, text in rows
    )


def test_only_maximal_repeats_are_listed(spark):
    docs = frame(spark, [(1, "a b c d e f x a b c d e f y b c d e f")])
    (row,) = measure_repetition(docs).collect()
    assert list(map(tuple, row.repeats)) == [(0, 6), (7, 13), (14, 19)]


def test_rejects_documents_just_past_each_threshold(spark):
    def repeat_with_gap(phrase: str, gap_words: int) -> str:
        return f"{phrase} {generate_text(1, gap_words)} {phrase}"

    expected = {
        None: (True, False),
        generate_text(1, 9): (True, False),
        generate_text(1, 10): (False, True),
        repeat_with_gap("a b c d e", 40): (False, True),
        repeat_with_gap("a b c d e", 39): (True, False),
        repeat_with_gap("a b c d " + "e" * 60, 40): (False, False),
        repeat_with_gap(generate_text(2, 200), 3000): (False, True),
        repeat_with_gap(generate_text(2, 201), 3000): (False, False),
        "again " * 200_000: (True, False),
    }
    result = flag_repetition(frame(spark, list(enumerate(expected)))).orderBy("doc_id")
    assert list(map(tuple, result.select("base_failed", "kept").collect())) == [
        *expected.values()
    ]
