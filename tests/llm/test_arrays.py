"""The array algorithms inside tasks, each against its plain definition."""

from itertools import combinations, pairwise, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.anchors import split_into_passages
from macroloom.llm.arrays import coverage_mask, offsets
from macroloom.llm.automaton import SuffixAutomaton
from macroloom.llm.flow import solve_min_cost_flow
from macroloom.llm.packing import best_fit_decreasing
from macroloom.llm.repetition import build_suffix_array
from macroloom.llm.simhash import find_pairs_within_radius
from macroloom.llm.string_sort import SortedStrings
from macroloom.llm.texts import Texts

property_test_settings = settings(
    deadline=None, max_examples=150, derandomize=True, database=None
)
symbol_lists = st.lists(st.integers(0, 2), max_size=30)


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5))))
def test_covered_positions_are_the_union_of_the_spans(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= at < start + size for start, size in spans) for at in range(25)
    ]
    assert coverage_mask(starts, starts + sizes, 25).tolist() == expected


@property_test_settings
@given(st.lists(symbol_lists.map(bytes), max_size=5))
def test_each_window_is_in_one_passage_and_equal_windows_share_their_anchor(texts):
    anchor_of = {}
    for batch in (Texts(texts), Texts(texts[::-1][:2])):
        found = split_into_passages(batch.bytes, batch.bounds, batch.sizes, 6, 3)
        windows = 0
        for _, start, end, at, anchor in zip(*found):
            for first in range(start, end - 5):
                window = batch.joined[first : first + 6]
                windows = windows + 1
                assert b"\n" not in window and 0 <= at - first <= 3
                assert anchor_of.setdefault(window, (anchor, at - first)) == (
                    anchor,
                    at - first,
                )
        assert windows == sum(max(len(text) - 5, 0) for text in batch.each)


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes), max_size=40
    )
)
def test_multikey_quicksort_orders_strings_and_finds_common_prefixes(strings):
    ranked = SortedStrings(strings, 20)
    assert [strings[n] for n in ranked.order] == sorted(strings)
    assert ranked.common.tolist() == [
        len(commonprefix(two)) for two in pairwise(sorted(strings))
    ]


@property_test_settings
@given(symbol_lists)
def test_prefix_doubling_gives_the_suffix_array_and_common_prefixes(text):
    text = [*text, -1]
    order, common = build_suffix_array(np.array(text))
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in order] == suffixes
    assert common.tolist() == [len(commonprefix(two)) for two in pairwise(suffixes)]


@property_test_settings
@given(
    symbol_lists,
    st.lists(st.lists(st.integers(-1, 2), max_size=12), max_size=4),
    st.integers(1, 6),
)
def test_matching_statistics_are_the_longest_matches_and_their_first_ends(
    reference, probes, limit
):
    flat = np.array([symbol for probe in probes for symbol in probe], np.int64)
    bounds = offsets([len(probe) for probe in probes])
    matched, first_end = SuffixAutomaton.of(reference).matching_statistics(
        flat, bounds, limit
    )
    expected, known = [], bytes(reference)
    for probe in (bytes(symbol % 256 for symbol in probe) for probe in probes):
        for end in range(1, len(probe) + 1):
            size = max(
                n for n in range(min(limit, end) + 1) if probe[end - n : end] in known
            )
            expected.append((size, known.find(probe[end - size : end]) + size - 1))
    assert list(zip(matched, first_end)) == expected


@property_test_settings
@given(st.lists(st.integers(1, 12), max_size=30))
def test_best_fit_leaves_the_rooms_of_a_search_through_all_bins(lengths):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        rooms.append((rooms.pop(rooms.index(min(fitting))) if fitting else 12) - length)
    heads, _ = best_fit_decreasing(lengths, 12)
    assert sorted(12 - used for used in np.bincount(heads, lengths) if used) == sorted(
        rooms
    )


@property_test_settings
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_no_assignment_is_cheaper_than_the_flow(supplies, costs):
    costs, rooms = np.reshape(costs, (3, 3)), [1, 2, 3]
    sent = solve_min_cost_flow(supplies, rooms, costs)
    units = np.repeat(range(3), supplies)
    flow = np.array(
        [[sent[source, target] for target in range(3)] for source in range(3)]
    )
    assert (
        flow.min() >= 0
        and flow.sum(axis=1).tolist() == supplies
        and all(flow.sum(0) <= rooms)
    )
    choices = (
        np.array(targets, int) for targets in product(range(3), repeat=len(units))
    )
    fitting = (
        targets
        for targets in choices
        if all(np.bincount(targets, minlength=3) <= rooms)
    )
    assert (flow * costs).sum() == min(
        costs[units, targets].sum() for targets in fitting
    )


@pytest.mark.parametrize(("old", "new"), [(1, 24), (7, 3), (5, 5), (40_000, 50_000)])
def test_without_costs_only_the_surplus_moves_and_in_few_transfers(old, new):
    supplies = np.random.default_rng(old).integers(0, 1 << 40, old).tolist()
    rooms = [sum(supplies) // new + 1] * new
    flow = solve_min_cost_flow(supplies, rooms)
    sent = [0] * old
    received = [0] * new
    for (source, target), amount in flow.items():
        sent[source] += amount
        received[target] += amount
    assert sent == supplies and max(received) <= rooms[0] and min(flow.values()) > 0
    assert sum(flow[shard, shard] for shard in range(old)) == sum(
        map(min, supplies, rooms)
    )
    assert sum(source != target for source, target in flow) < max(old, new)


def test_a_flow_needs_enough_room():
    with pytest.raises(ValueError, match="too little room"):
        solve_min_cost_flow([3], [2], np.zeros((1, 1), int))


@pytest.mark.parametrize("two_sided", [False, True])
def test_skipping_tiles_loses_no_near_pair(two_sided):
    random = np.random.default_rng(1)
    centres = np.array(
        [(1 << ones) - 1 for ones in random.integers(0, 65, 1200).tolist()], "u8"
    )
    values = np.unique(centres ^ (1 << random.integers(0, 64, 1200, np.uint64)))
    is_high = random.random(len(values)) < 0.5 * two_sided
    tiles = find_pairs_within_radius(values.view(np.int64), is_high, 4)
    found = {
        (min(pair), max(pair))
        for tile in tiles
        for pair in zip(*tile)
        if pair[0] != pair[1]
    }
    pairs = combinations(enumerate(values.tolist()), 2)
    near = (
        (a, b) for (a, left), (b, right) in pairs if (left ^ right).bit_count() <= 4
    )
    assert found == {(a, b) for a, b in near if (is_high[a] != is_high[b]) == two_sided}
