"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from ticketlake.llm.texts import sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1
# Number of consecutive suffixes processed by each lane of the vectorised LCP computation.
_LANE = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes are
    first sorted by as many symbols as fit in a key. Each subsequent pass uses the current ranks
    to double the sorted prefix length, and only processes groups that are still tied.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    keys, depth = _encode_leading_symbols(data)
    suffix_array = np.empty(len(data), np.int64)
    rank = np.zeros(len(data) + 1, np.int32)
    suffixes = slots = np.arange(len(data))
    while len(slots):
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_BYTES
        keys >>= POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_group_start[:-1]) + 1

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = groups[tied] << POSITION_BITS | rank[suffixes + depth]
        depth *= 2
    return suffix_array


def _encode_leading_symbols(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix as an integer key, and the prefix length. Zero marks the end."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int16)
    radix, depth = max(int(codes[-1]), 1) + 1, 1
    while radix ** (depth + 1) <= 2 ** (63 - POSITION_BITS):
        depth += 1
    symbols = np.concatenate([codes[data], np.zeros(depth, np.int16)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys *= radix
        keys += symbols[offset : offset + len(data)]
    return keys, depth


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP in bytes of each sorted suffix and its predecessor, capped at ``limit``.

    Follows Kasai et al. (2001): in text order the LCP decreases by at most one per suffix, so
    matched bytes need not be compared again. This version is vectorised over many short lanes of
    the text that advance in lockstep.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    blocks = sliding_uint64(data).copy()
    lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE].copy()
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(lanes):
            n_matched = lane_lcp[lanes]
            diff_bits = (
                blocks[starts[lanes] + n_matched]
                ^ blocks[prev_starts[lanes] + n_matched]
            )
            lane_lcp[lanes] = n_matched + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            lanes = lanes[diff_bits == 0]
            lanes = lanes[lane_lcp[lanes] < max_lcp[lanes]]
        lcp[step::_LANE] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffix_array]
