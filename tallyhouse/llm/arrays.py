"""NumPy helpers for ragged arrays: variable-length lists stored as one flat array with start offsets."""

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash where each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hash(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one item to each sequence."""
    return mix64(sequences * np.uint64(0x9E3779B97F4A7C15) + items)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_lists(ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reduce each list with `ufunc`, returning zero for empty lists."""
    non_empty = sizes > 0
    reduced = ufunc.reduceat(values, sizes_to_offsets(sizes)[:-1][non_empty])
    result = np.zeros(len(sizes), reduced.dtype)
    result[non_empty] = reduced
    return result


def sum_lists(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    return reduce_lists(np.add, values, sizes)


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float = 0
) -> np.ndarray:
    """Return the values at `indices`, using `default` where the index is -1."""
    return np.append(values, values.dtype.type(default))[indices]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
