"""Multikey quicksort (Bentley and Sedgewick 1997), vectorized over a bucket's unsorted ranges."""

import numpy as np

from macroloom.llm.arrays import offsets, expand_ranges


class SortedStrings:
    """Sort order and longest common prefix (LCP) array for strings of at most ``width`` bytes."""

    def __init__(self, strings: list[bytes], width: int) -> None:
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self._width = width // 8 * 8 + 8
        self._bytes = self._padded(strings)
        # Pack eight bytes per sort key. Length is the last key, to distinguish padding from NULs.
        keys = np.column_stack([self._bytes.view(">u8"), self.sizes.astype(np.uint64)])
        self.order = _multikey_quicksort(keys)
        prev_indices = self.order[:-1]
        next_indices = self.order[1:]
        max_lcp = np.minimum(self.sizes[prev_indices], self.sizes[next_indices])
        self.common = _common_prefix_lengths(
            self._bytes[prev_indices], self._bytes[next_indices], max_lcp
        )

    def _padded(self, strings: list[bytes]) -> np.ndarray:
        return (
            np.array(strings, f"S{self._width}").view(np.uint8).reshape(-1, self._width)
        )

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per string, shared only by those with the same ``depth``-byte prefix."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = offsets(self.common < depth)
        return class_ids

    def common_with(self, other: bytes) -> np.ndarray:
        """Return the length of each string's longest common prefix with ``other``."""
        max_lcp = np.minimum(self.sizes, len(other))
        return _common_prefix_lengths(self._bytes, self._padded([other]), max_lcp)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
) -> np.ndarray:
    mismatches = left != right
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), max_lcp)


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using three-way partitioning on each key column.

    Only rows equal to the pivot advance to the next column, so keys already known to be equal
    are never compared again.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = expand_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[order[positions], depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
