"""Range, span and hash operations on the flat arrays that tasks use to store batches of texts."""

import numpy as np

# Odd 64-bit multipliers: the golden ratio, and the first constant of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, for segments delimited by ``bounds``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment delimited by ``bounds``."""
    return np.diff(offsets(values)[bounds])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    edges = np.concatenate([[0], np.column_stack(merged(starts, ends)).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(
    tokens: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each span, in time independent of span length.

    Identical spans hash to the same value in any array. Collisions are rare but possible, so use
    the hashes for candidate generation or feature hashing, never as proof of equality.
    """
    powers = _hash_base_powers(len(tokens) + 1)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.multiply(
        powers[:-1], tokens, out=prefix_sums[1:], dtype=np.uint64, casting="unsafe"
    )
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[ends] - prefix_sums[starts]
    # Make hashes position-independent: shift each span to the array's end, then back to offset 0.
    hashes *= powers[::-1][starts]
    hashes *= np.uint64(pow(_HASH_BASE, -len(tokens), 1 << 64))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_MIX_MULTIPLIER)
    return hashes.view(np.int64)


def _hash_base_powers(count: int) -> np.ndarray:
    """Compute the first ``count`` powers of the hash base.

    Vectorized doubling is faster than a sequential cumulative product.
    """
    powers, num_filled = np.empty(count, np.uint64), 1
    powers[0] = _HASH_BASE
    while num_filled < count:
        step = min(num_filled, count - num_filled)
        np.multiply(
            powers[:step],
            powers[num_filled - 1],
            out=powers[num_filled : num_filled + step],
        )
        num_filled += step
    return powers
