"""Build suffix arrays for a shard, compute longest common prefix (LCP) lengths, and merge sorted runs."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sparkdocs.llm.arrays import run_starts

# Kasai's algorithm is vectorized across lanes, each covering at most this many consecutive suffixes.
_LANE_SIZE = 64

# Number of symbols compared in the initial probe. Most comparisons end within it.
_PROBE_LENGTH = 16


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    Uses prefix doubling (Larsson and Sadakane, 2007): each group of suffixes with a common prefix is
    refined by the ranks of the suffixes following that prefix. Fully sorted groups are skipped.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    keys, prefix_length = _pack_leading_symbols(symbols, 63 - index_bits)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_pairs(keys, suffixes, index_bits)
        is_group_start = run_starts(keys)
        group_ids = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        suffix_array[slots], rank[suffixes] = suffixes, group_ids + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_ids[unsorted] << index_bits
            | rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array, rank[:size] - 1


def compute_lcp_lengths(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    rank: np.ndarray,
    starts: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return the LCP length of each suffix in ``starts`` with its sorted predecessor, capped at ``max_length``.

    The LCP length drops by at most one between consecutive text positions (Kasai et al., 2001), so
    each comparison resumes from that lower bound. ``starts`` must be in ascending order.
    """
    padding = np.ones(2 * max_length + _PROBE_LENGTH, np.int16)
    left, right = (
        np.concatenate([symbols.astype(np.int16), padding * sentinel])
        for sentinel in (-1, -2)
    )
    views = [
        (sliding_window_view(left, width), sliding_window_view(right, width))
        for width in (_PROBE_LENGTH, max_length)
    ]
    predecessors = np.where(
        rank[starts] > 0, suffix_array[rank[starts] - 1], len(symbols)
    )
    is_lane_start = np.append(
        run_starts(
            starts - np.arange(len(starts)), np.arange(len(starts)) // _LANE_SIZE
        ),
        True,
    )
    lcp = np.zeros(len(starts), np.int64)
    lanes = np.flatnonzero(is_lane_start[:-1])
    while len(lanes):
        active = lanes
        for left_view, right_view in views:
            mismatches = (
                left_view[starts[active] + lcp[active]]
                != right_view[predecessors[active] + lcp[active]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
            lcp[active] = np.minimum(
                lcp[active]
                + np.where(has_mismatch, first_mismatch, mismatches.shape[1]),
                max_length,
            )
            active = active[~has_mismatch & (lcp[active] < max_length)]
        lanes = lanes[~is_lane_start[lanes + 1]] + 1
        lcp[lanes] = np.maximum(lcp[lanes - 1] - 1, 0)
    return lcp


def merge_runs(keys: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, merging the sorted runs between ``boundaries`` pairwise by binary search."""
    if len(boundaries) <= 2:
        return np.arange(boundaries[0], boundaries[-1])
    middle = len(boundaries) // 2
    left = merge_runs(keys, boundaries[: middle + 1])
    right = merge_runs(keys, boundaries[middle:])
    return np.insert(left, np.searchsorted(keys[left], keys[right]), right)


def _pack_leading_symbols(symbols: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into at most ``max_bits`` bits. Return the keys and the prefix length."""
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_length = max_bits // symbol_bits
    padded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)]
    return keys, prefix_length


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packing each into one integer if it fits, which is several times faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (2**value_bits - 1)
