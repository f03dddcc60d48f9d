"""Suffix automaton (Blumer et al. 1985) for one reference shard, stored as serializable arrays."""

from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts every substring of a sequence of small non-negative integer symbols.

    A sequence of n symbols has at most 2n states and 3n transitions. ``moves`` holds the sorted
    transition keys, with the state packed into the upper 32 bits and the symbol into the lower 32.
    """

    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_ends: np.ndarray

    @classmethod
    def of(cls, symbols: list[int]) -> "SuffixAutomaton":
        """Build the automaton, one symbol at a time."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0 and (target := edges[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
        keys = np.fromiter(
            (n << 32 | s for n, out in enumerate(edges) for s in out), np.int64
        )
        targets = np.fromiter(
            (target for out in edges for target in out.values()), np.int64
        )
        order = np.argsort(keys)
        return cls(
            keys[order], targets[order], *map(np.array, (links, lengths, first_ends))
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the sequences delimited by ``bounds`` through the automaton in lockstep.

        For each position, return the length of the longest match ending there, capped at ``limit``,
        and the end position of its first occurrence in the reference. Negative symbols never match.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        first_end = np.full(len(symbols), -1)
        pos, end = bounds[:-1], bounds[1:]
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(self.moves) and (active := pos < end).any():
            pos = pos[active]
            end = end[active]
            state = state[active]
            length = length[active]
            key = state << 32 | symbols[pos]
            idx = np.minimum(np.searchsorted(self.moves, key), len(self.moves) - 1)
            found = self.moves[idx] == key
            consumed = found | (state == 0)
            state = np.where(found, self.targets[idx], np.maximum(self.links[state], 0))
            length = np.where(found, np.minimum(length + 1, limit), self.lengths[state])
            suffix_link = np.maximum(self.links[state], 0)
            state = np.where(self.lengths[suffix_link] >= limit, suffix_link, state)
            match_lengths[pos], first_end[pos] = length, self.first_ends[state]
            pos = pos + consumed
        return match_lengths, first_end
