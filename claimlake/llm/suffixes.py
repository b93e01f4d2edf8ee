"""Suffix array construction and search over one shard of a corpus.

A shard is an array of non-negative symbols in which every text ends with a unique sentinel. Sentinels are numbered
from 0 and are smaller than all other symbols, so all suffixes are distinct and no match crosses a text boundary.
"""

import numpy as np

from claimlake.llm.arrays import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


def concat_with_sentinels(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a shard from the texts ``symbols[offsets[i]:offsets[i + 1]]``, shifting symbols up by the text count."""
    num_texts = len(offsets) - 1
    return np.insert(
        symbols.astype(np.int32) + num_texts, offsets[1:], np.arange(num_texts)
    )


def build_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes whose ranks are still tied."""
    size = len(shard)
    bits = max(size - 1, int(shard.max(initial=0))).bit_length()
    keys, prefix_len = _pack_prefix_keys(shard, 63 - bits)
    rank = np.empty(size, np.int32)
    suffixes = np.arange(size)
    tied_positions = np.arange(size, dtype=np.int32)
    while tied_positions.size:
        keys, suffixes = _sort_key_value_pairs(keys, suffixes, bits)
        is_run_start = run_start_mask(keys)
        rank[suffixes] = ranks = np.maximum.accumulate(tied_positions * is_run_start)
        tied_idx = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        suffixes = suffixes.take(tied_idx)
        tied_positions = tied_positions.take(tied_idx)
        keys = ranks.take(tied_idx).astype(np.int64) << bits | rank.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len = 2 * prefix_len
    suffix_array = np.empty(size, np.int32)
    suffix_array[rank] = np.arange(size, dtype=np.int32)
    return suffix_array


def _pack_prefix_keys(shard: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit in ``key_bits``. Return the keys and the prefix length."""
    symbol_bits = int(shard.max(initial=1)).bit_length()
    keys = shard.astype(np.int64)
    prefix_len = key_bits // symbol_bits
    for offset in range(1, prefix_len):
        keys <<= symbol_bits
        keys[:-offset] |= shard[offset:]
    return keys, prefix_len


def _sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Pack each pair into one integer, since a direct sort is several times faster than argsort.
    keys <<= bits
    keys |= values
    keys.sort()
    return keys >> bits, keys & ((1 << bits) - 1)


def common_prefix_lengths(
    left: np.ndarray, left_pos: np.ndarray, right: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length at each position pair. A mismatch must occur before either array ends."""
    lengths = np.zeros(len(left_pos), np.int64)
    active = np.flatnonzero(left.take(left_pos) == right.take(right_pos))
    matched_len = 1
    while active.size:
        offsets = (
            matched_len
            + np.arange(
                max(1, min(matched_len // 4, _COMPARISON_BATCH_SIZE // active.size))
            )[:, None]
        )
        equal = left.take(left_pos[active] + offsets, mode="clip") == right.take(
            right_pos[active] + offsets, mode="clip"
        )
        all_equal = equal.all(axis=0)
        lengths[active[~all_equal]] = matched_len + (
            equal[:, ~all_equal].argmin(axis=0) if len(offsets) > 1 else 0
        )
        active = active[all_equal]
        matched_len = matched_len + len(offsets)
    return lengths


def bisect(
    shard: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    upper_bound: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised binary search of ``suffix_array`` for each ``patterns[start : start + length]``.

    Returns the lower bound of the suffixes that start with each pattern (the upper bound if ``upper_bound`` is set),
    and the length of the pattern's longest prefix found in the shard. A negative symbol must appear somewhere after
    every pattern.
    """
    low = np.full(len(starts), -1)
    high = np.full(len(starts), len(suffix_array))
    low_lcp, high_lcp = np.zeros((2, len(starts)), np.int64)
    while (active := np.flatnonzero(high - low > 1)).size:
        middle = (low[active] + high[active]) // 2
        suffix_pos = suffix_array[middle]
        pattern_pos = starts[active]
        pattern_len = lengths[active]
        # Skip the prefix a pattern shares with both bounds, since every suffix between them has it too.
        min_lcp = np.minimum(low_lcp[active], high_lcp[active])
        lcp = np.minimum(
            min_lcp
            + common_prefix_lengths(
                shard, suffix_pos + min_lcp, patterns, pattern_pos + min_lcp
            ),
            pattern_len,
        )
        go_right = np.where(
            lcp == pattern_len,
            upper_bound,
            patterns[pattern_pos + lcp] > shard[suffix_pos + lcp],
        )
        low[active[go_right]], low_lcp[active[go_right]] = (
            middle[go_right],
            lcp[go_right],
        )
        high[active[~go_right]], high_lcp[active[~go_right]] = (
            middle[~go_right],
            lcp[~go_right],
        )
    return high, np.maximum(low_lcp, high_lcp)
