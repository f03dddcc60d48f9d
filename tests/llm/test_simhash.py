"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from macroloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    frame,
    edge_case_rows,
    generate_text,
    sorted_rows,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def joined(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_by_hamming_distance(
    values: set[int], radius: int
) -> dict[int, frozenset[int]]:
    pairs = combinations(values, 2)
    return joined(
        values, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius)
    )


def test_groups_match_brute_force_pairwise_comparison(spark):
    words, rows = generate_text(1, 600).split(), []
    for step in range(60):
        words[step * 10] = "edit"
        rows.append((100 - step, " ".join(words)))
    rows += [
        (1, "Two Words"),
        (2, "two\n\nWORDS"),
        (3, "É a b c d"),
        (4, "é a b c d"),
        *edge_case_rows(),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance({value for _, value in fingerprints}, 4)
    assert any((a ^ b).bit_count() > 4 for a, group in groups.items() for b in group)

    def get_component_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    result = find_near_duplicate_groups(frame(spark, rows)).collect()
    actual = sorted_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == sorted_rows(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(("radius", "cell_size"), [(4, 20), (0, 100), (12, 40)])
def test_bucketing_and_skew_splitting_preserve_connected_components(
    spark, radius, cell_size
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(40)] + [7] * 60
    flip_masks = (sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(700))
    values = {rng.choice(centres) ^ mask for mask in flip_masks} | set(centres[:20])
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius, cell_size).collect()
    assert joined(values, edges) == cluster_by_hamming_distance(values, radius)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, other_text),
    ]
    deduplicated = drop_near_duplicates(
        frame(spark, [*rows, (9, None), (8, "")])
    ).collect()
    assert sorted_rows(row[:2] for row in deduplicated) == sorted_rows(
        [rows[1], rows[4], (8, "")]
    )
    assert {row[5:] for row in deduplicated} == {CONFLICTING_COLUMNS}
