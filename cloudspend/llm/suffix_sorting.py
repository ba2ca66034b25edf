"""Sort the suffixes in one bucket and find duplicate byte windows among them."""

from collections.abc import Sequence

import numpy as np

_KEY_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort the rows of ``keys`` lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a random pivot on one key, and only the rows equal to
    the pivot advance to the next key. All partitions at the same recursion depth are split in one
    vectorized pass.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = np.cumsum(sizes) - sizes
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(partition_ids)) + (starts - offsets)[partition_ids]
        rows = order[positions]
        values = keys[rows, depths[partition_ids]]
        pivots = values[offsets + rng.integers(sizes)][partition_ids]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]
        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes))
        starts = np.repeat(starts - offsets, 3) + np.cumsum(sizes) - sizes
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the zero-padded strings."""
    width = (max(map(len, strings)) // _KEY_BYTES + 1) * _KEY_BYTES
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return order, np.append(0, mismatches.argmax(axis=1))


def compare_windows(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicates among the windows around the start positions of a bucket's suffixes.

    ``left_contexts`` holds the bytes preceding each suffix, in reverse order. Two windows starting
    ``shift`` bytes before their suffixes are equal if both the suffixes and the left contexts share
    long enough prefixes, which puts them in the same run of both sort orders.

    Returns two masks indexed by ``shift`` and suffix. The first marks windows that are duplicated
    within the bucket. The second marks one copy of each window whose run reaches the bucket
    boundary, and which may therefore also occur in another bucket.
    """
    order, suffix_lcp = sort_strings(suffixes)
    context_order, context_lcp = sort_strings(left_contexts)
    context_rank = np.argsort(context_order)[order]
    min_shift = window_size - np.array([len(text) for text in suffixes])[order]
    max_shift = np.array([len(text) for text in left_contexts])[order]
    is_duplicate, at_boundary = np.zeros((2, max_shift.max() + 1, len(order)), bool)
    for shift in range(min_shift.min(), max_shift.max() + 1):
        candidates = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        suffix_run = np.cumsum(suffix_lcp < window_size - shift)
        context_run = np.cumsum(context_lcp < shift)
        window_keys = (
            suffix_run[candidates] << 32 | context_run[context_rank[candidates]]
        )
        _, first_idx, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate[shift, order[candidates]] = counts[inverse] > 1
        run = suffix_run[candidates[first_idx]]
        at_boundary[shift, order[candidates[first_idx]]] = (run == suffix_run[0]) | (
            run == suffix_run[-1]
        )
    return is_duplicate, at_boundary
