"""Test benchmark decontamination against brute-force containment of all item-document pairs."""

import random
import re

import pytest

from macroloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    frame,
    edge_case_rows,
    generate_text,
    sorted_rows,
)
from tests.support import get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[n:] for n in range(5))))


@pytest.mark.parametrize(("threshold", "broadcast_bytes"), [(0.8, 1 << 20), (0.5, 0)])
def test_finds_all_items_at_or_above_threshold(spark, threshold, broadcast_bytes):
    options = {"threshold": threshold, "broadcast_bytes": broadcast_bytes}
    rng = random.Random(2)
    template = "Which of the following statements is true? "
    items = [
        (n, template * (n % 2) + generate_text(n, size))
        for n, size in enumerate(range(5, 125, 3))
    ]
    rows = [
        (500, f"{generate_text(1, 9000)} {items[0][1].upper()}, {items[9][1]}."),
        (501, template),
    ]
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        words[rng.randrange(len(words))] = "changed"
        leaked_text = " ".join(words[: round(len(words) * rng.uniform(0.6, 1.2))])
        rows.append((doc_id, f"{generate_text(1000 + doc_id, doc_id)}\n{leaked_text}"))
    rows += edge_case_rows()
    item_shingles = [(item_id, shingles(text)) for item_id, text in items]
    expected = []
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        scores = [
            (item_id, len(doc_shingles & item) / len(item))
            for item_id, item in item_shingles
        ]
        expected.append((doc_id, [match for match in scores if match[1] >= threshold]))
    assert 40 < sum(bool(matches) for _, matches in expected) < 200
    edge_case_items = [(90, None), (91, ""), (92, "one"), (93, items[0][1]), items[9]]
    benchmark_df = spark.createDataFrame(items + edge_case_items, ITEMS_SCHEMA)
    result = find_contamination(frame(spark, rows), benchmark_df, **options).collect()
    assert sorted_rows(
        (r.doc_id, list(map(tuple, r.matches))) for r in result
    ) == sorted_rows(expected)


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (2, None),
        (None, "clean"),
        (None, "clean"),
    ]
    benchmark_df = spark.createDataFrame([(None, generate_text(1, 20))], ITEMS_SCHEMA)
    clean_df = drop_contaminated(frame(spark, rows), benchmark_df)
    assert sorted_rows(clean_df.collect()) == sorted_rows(
        (*r, *[None] * 3, *CONFLICTING_COLUMNS) for r in rows[1:]
    )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(clean_df))
