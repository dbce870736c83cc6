"""A suffix array over word ids, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from stationqc.llm.words import run_starts


class SuffixArray:
    """The sorted suffixes of ``symbols``. Symbol 0 is a separator that never matches, and the input must end with it.

    Search methods take arrays ``starts`` and ``lengths``; pattern ``i`` is the ``lengths[i]`` symbols of
    ``patterns`` beginning at ``starts[i]``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes on each pass."""
        self.symbols = symbols
        self.order = np.flatnonzero(symbols)
        separators = np.flatnonzero(symbols == 0)
        suffix_lengths = np.repeat(
            separators, np.diff(separators, prepend=-1)
        ) - np.arange(len(symbols))
        rank = symbols.astype(np.int64)
        tied = np.arange(len(self.order))
        prefix_length = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
            sort_indices = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_indices]
            is_run_start = run_starts(keys[sort_indices])
            rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
            prefix_length *= 2
            tied = tied[
                ~(is_run_start & np.append(is_run_start[1:], True))
                & (suffix_lengths[suffixes] >= prefix_length)
            ]

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and longest common prefix (LCP) lengths with the adjacent suffixes."""
        low, lcp_low, lcp_high = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            matching = np.flatnonzero(lcp < length)
            while len(matching):
                matching = matching[
                    self.symbols[suffix[matching] + lcp[matching]]
                    == patterns[start[matching] + lcp[matching]]
                ]
                lcp[matching] += 1
                matching = matching[lcp[matching] < length[matching]]
            is_less = self.symbols[suffix + lcp] < patterns.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, after_matches, is_less)
            low[active[go_right]], lcp_low[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix that occurs in ``symbols``."""
        _, lcp_low, lcp_high = self._bisect(
            patterns, starts, lengths, after_matches=False
        )
        return np.maximum(lcp_low, lcp_high)

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``order`` of each pattern's first match, and its number of matches."""
        first, end = (
            self._bisect(patterns, starts, lengths, after_matches)[0]
            for after_matches in (False, True)
        )
        return first, end - first
