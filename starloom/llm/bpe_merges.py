"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges all occurrences of the
lowest-ranked pair in every word. Only the pairs adjacent to a merge are looked up again, by binary
search over the sorted pair keys. Fully merged words are removed from the array.

The keys also include pairs that may become mergeable after either side merges with a neighbour. Any
other pair is a hard boundary that no token can span, so its two sides are processed as separate
words. This keeps the iteration count low even for a word of a million characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from starloom.llm.arrays import run_offsets

# Sentinel ranks for pairs that may merge later and for hard boundaries. Both sort after every real rank.
_LATER, _WALL = 2**31 - 2, 2**31 - 1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of sorted symbol pair `keys`, their `ranks`, and the merged symbol for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build a table from (left, right, merged) tuples, given in the order they were learned."""
        ranks = {2**63 - 1: _WALL}
        prefixes = {}
        suffixes = {}
        for rank, (left, right, merged) in enumerate(merges):
            for symbol in (left, right):
                prefixes.setdefault(symbol, [symbol])
                suffixes.setdefault(symbol, [symbol])
            if merged in prefixes:
                raise ValueError(
                    f"merge {rank} makes a symbol that an earlier merge already made or used"
                )
            for suffix in suffixes[left]:
                for prefix in prefixes[right]:
                    ranks.setdefault(suffix << 32 | prefix, _LATER)
            ranks[left << 32 | right] = rank
            prefixes[merged], suffixes[merged] = [*prefixes[left], merged], [
                *suffixes[right],
                merged,
            ]
        keys = sorted(ranks)
        merged_symbols = np.array([merged for _, _, merged in merges], np.int32)
        return cls(
            np.array(keys, np.int64),
            np.array([ranks[key] for key in keys], np.int32),
            merged_symbols,
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to non-empty words and return the tokens and per-word offsets."""
        symbols, positions = symbols.astype(np.int32), np.arange(len(symbols))
        tokens = np.full(len(symbols), -1, np.int32)
        # `ranks[i]` is the rank of the pair formed by symbols `i` and `i + 1`.
        ranks = np.empty(len(symbols), np.int32)
        ranks[:-1] = self._ranks_of(symbols[:-1], symbols[1:])
        ranks[offsets[1:] - 1] = _WALL
        while len(symbols):
            word_offsets = np.concatenate([[0], np.flatnonzero(ranks == _WALL) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks < _LATER
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.products[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx + 1]
            is_active[merge_idx + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            is_new = is_new[active]

            stale_idx = np.flatnonzero(
                (is_new[:-1] | is_new[1:]) & (ranks[:-1] != _WALL)
            )
            ranks[stale_idx] = self._ranks_of(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
        starts = np.flatnonzero(tokens >= 0)
        return tokens[starts], np.searchsorted(starts, offsets)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        inverse, unique_keys = pd.factorize(left.astype(np.int64) << 32 | right)
        indices = np.searchsorted(self.keys, unique_keys)
        return np.where(self.keys[indices] == unique_keys, self.ranks[indices], _WALL)[
            inverse
        ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting from the left."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[runs[:-1]], np.diff(runs))) % 2 == 0
    ]
