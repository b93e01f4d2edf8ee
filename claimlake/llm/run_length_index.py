"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run boundaries (Gagie, Navarro
and Prezza, *Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space*, 2020), and streaming
matching statistics based on Boucher et al., *PHONI*, 2021.
"""

import numpy as np

from claimlake.llm.arrays import lengths_to_offsets, find_runs
from claimlake.llm.suffixes import (
    common_prefix_lengths,
    build_suffix_array,
    concat_with_sentinels,
)


class _RunStartBitVector:
    """A bit vector marking the BWT rows where a run starts (Mäkinen and Navarro, *Succinct Suffix Arrays Based on
    Run-Length Encoding*, 2005). A rank query finds a row's run in constant time.
    """

    def __init__(self, run_offsets: np.ndarray):
        bits = np.zeros((run_offsets[-1] | 63) + 1, bool)
        bits[run_offsets] = True
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._last_run_before = lengths_to_offsets(np.bitwise_count(self._words)) - 1

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        shift = (~rows & 63).view(np.uint64)
        return self._last_run_before[word_idx] + np.bitwise_count(
            self._words[word_idx] << shift
        )


class RunLengthIndex:
    """An index over one shard of byte strings, each with a count of identical copies.

    Suffixes of identical copies are adjacent in sorted order, so copies lengthen the BWT runs without adding new ones.
    Once built, the index stores a few integers per run and at most four bits per input byte.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, copies: np.ndarray):
        """Build the index from ``data``, the concatenation of strings with the given ``lengths``."""
        # Cap copies at two: a string that occurs twice already matches in full, so further copies need no rows.
        copies = np.minimum(copies, 2)
        self._lengths = lengths
        self._end_rows = lengths_to_offsets(copies)[:-1]
        shard = concat_with_sentinels(data, lengths_to_offsets(lengths))
        suffix_array = build_suffix_array(shard)
        # In the BWT, every sentinel is encoded as 0 and byte b as b + 1.
        bwt = np.maximum(
            shard.take(suffix_array - 1, mode="wrap") - len(lengths) + 1, 0
        ).astype(np.uint16)
        heads, run_lengths = find_runs(bwt)
        symbols = bwt[heads]
        head_samples = suffix_array[heads]
        tail_samples = suffix_array[heads + run_lengths - 1]
        run_lengths = np.add.reduceat(
            np.repeat(copies, lengths + 1).take(suffix_array), heads
        )
        run_offsets = lengths_to_offsets(run_lengths)
        self._starts = _RunStartBitVector(run_offsets)

        # The LF mapping (stepping back one byte) maps the runs, in symbol order, to consecutive rows.
        symbol_order = np.argsort(symbols, kind="stable")
        lf_shifts = -run_offsets[:-1]
        lf_shifts[symbol_order] += lengths_to_offsets(run_lengths[symbol_order])[:-1]

        # The LF mapping makes a run's tail adjacent to the head of the next run with the same symbol, so compute their
        # longest common prefix (LCP) from the text at their suffix-array samples. Any other adjacent rows were already
        # adjacent before the step, and their LCP grows by one.
        prev_runs = symbol_order[:-1]
        next_runs = symbol_order[1:]
        same_symbol = symbols[prev_runs] == symbols[next_runs]
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        head_lcps, tail_lcps = np.zeros((2, len(heads)), np.int32)
        lcps = 1 + common_prefix_lengths(
            shard, tail_samples[prev_runs], shard, head_samples[next_runs]
        )
        head_lcps[next_runs], tail_lcps[prev_runs] = lcps, lcps

        # Store each run's fields contiguously so that a step reads a single memory region.
        self._runs = np.stack(
            [run_offsets[:-1], run_offsets[1:] - 1, lf_shifts, head_lcps, tail_lcps],
            1,
            dtype=np.int32,
        )

    @property
    def run_count(self) -> int:
        return len(self._runs)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        All strings are scanned in lockstep, from last byte to first. The only state per string is its current BWT row
        and its LCP with the rows above and below.
        """
        longest_first = np.argsort(-self._lengths, kind="stable")
        rows = self._end_rows[longest_first]
        ends = np.cumsum(self._lengths)[longest_first]
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        match_lengths = np.empty(self._lengths.sum(), np.int32)
        steps = np.arange(1, self._lengths.max(initial=0) + 1)
        for step, num_active in zip(
            steps, np.searchsorted(-self._lengths[longest_first], -steps, side="right")
        ):
            rows = rows[:num_active]
            head, tail, lf_shift, head_lcp, tail_lcp = self._runs.take(
                self._starts.run_of(rows), axis=0
            ).T
            lcp_above = np.where(rows == head, head_lcp, lcp_above[:num_active] + 1)
            lcp_below = np.where(rows == tail, tail_lcp, lcp_below[:num_active] + 1)
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_shift
        return match_lengths
