"""Approximate string matching of benchmark passages against batches of texts.

By the q-gram lemma, a passage of `n` characters that occurs with at most `k` edits shares at least
`n + 1 - q * (k + 1)` q-grams with the matching substring, and they lie on `k + 1` adjacent diagonals of the
alignment matrix. The diagonals are therefore grouped into bands that overlap by half, shared q-grams
are counted per band, and only the passages that meet the bound in a band are aligned, within that band
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all ε-matches over a given length", 2006).
The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    to_list_array,
)
from starloom.llm.batches import slice_bounds

HITS_AT_ONCE, ALIGNMENTS_AT_ONCE = 2**20, 2**14

_FENCE, _BLANK = 0, ord(" ")
_LINE_BREAKS = code_points("\n\v\f\r\x85\u2028\u2029")
# Unicode has letters and digits in its first four planes only.
_FOLDED_CODES = 4 * 2**16
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds for detecting benchmark leakage.

    Each item is split into passages of `passage_chars` characters, one every `stride` and one at its end.
    A passage matches if it occurs with at most `max_edits` insertions, deletions and substitutions.
    A shorter item is a single passage with a proportional edit budget. Items under `min_chars` would cause
    false positives inside a line, so they must match whole lines with no edits. `q` only affects speed.
    """

    passage_chars: int = 64
    max_edits: int = 5
    stride: int = 8
    min_chars: int = 24
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "a passage within its edit budget must keep at least one q-gram; lower q or max_edits"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return lengths * self.max_edits // self.passage_chars

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for each passage length, per the q-gram lemma."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


class PassageIndex:
    """Q-gram and passage index over `item_id` and `text`. Positions refer to the concatenated, normalized items."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._half_band = max(rule.max_edits, 1)
        chars = map(chr, range(_FOLDED_CODES))
        self._folding = np.array(
            [ord(char.lower()[0]) if char.isalnum() else _BLANK for char in chars],
            np.uint32,
        )
        self._codes, source_positions, offsets = self._fold(items["text"].to_pylist())
        bounds = np.searchsorted(source_positions, offsets)
        starts = bounds[:-1] + rule.max_edits + 1
        ends = bounds[1:] - (self._codes[bounds[1:] - 1] == _BLANK)
        item_lengths = np.maximum(ends - starts, 0)
        lengths = np.minimum(item_lengths, rule.passage_chars)

        self._passages_of_item = (item_lengths > 0) * (
            (item_lengths - lengths + rule.stride - 1) // rule.stride + 1
        )
        self._items = np.repeat(np.arange(len(item_lengths)), self._passages_of_item)
        passage_offsets = rule.stride * concat_ranges(
            np.zeros_like(item_lengths), self._passages_of_item
        )
        self._starts = np.minimum(
            starts[self._items] + passage_offsets, (ends - lengths)[self._items]
        )
        self._ends = self._starts + lengths[self._items]

        self._short_passages: dict[bytes, list[int]] = {}
        for passage in np.flatnonzero(
            item_lengths[self._items] < rule.min_chars
        ).tolist():
            passage_codes = self._codes[self._starts[passage] : self._ends[passage]]
            self._short_passages.setdefault(passage_codes.tobytes(), []).append(passage)

        qgram_counts = (item_lengths >= rule.min_chars) * np.maximum(
            item_lengths - rule.q + 1, 0
        )
        qgram_positions = concat_ranges(starts, qgram_counts)
        self._needed = np.zeros(len(self._codes), np.int32)
        self._needed[qgram_positions] = np.repeat(
            rule.shared_grams(lengths), qgram_counts
        )
        # Index q-grams in a sparse hash table. Collisions only add false-positive hits and never drop a match.
        self._bucket_bits = min(len(qgram_positions).bit_length() + 5, 24)
        buckets = self._buckets(self._codes)[qgram_positions]
        self._places = qgram_positions[np.argsort(buckets)].astype(np.int32)
        self._bucket_offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=2**self._bucket_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._bucket_offsets) > 0

    @property
    def leaks_type(self) -> pa.DataType:
        """The Arrow type returned by `search`."""
        numeric_fields = {
            "share": pa.float64(),
            "edits": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
        return pa.list_(pa.struct({"item_id": self._ids.type, **numeric_fields}))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list for each text, with one entry per item that has a matching passage."""
        strings = texts.to_pylist()
        codes, source_positions, offsets = self._fold(strings)
        matches = [
            np.array([*self._whole_lines(strings, codes, source_positions)], np.int64)
            .reshape(-1, 3)
            .T
        ]
        for diagonals, item_positions in self._hits(codes):
            regions = self._regions(diagonals, item_positions)
            for batch_start in range(0, len(regions), ALIGNMENTS_AT_ONCE):
                matches.append(
                    self._align(
                        codes, regions[batch_start : batch_start + ALIGNMENTS_AT_ONCE]
                    )
                )
        passages, edits, ends = np.concatenate(matches, axis=1)
        starts = ends - (self._ends - self._starts)[passages]
        rows = (
            np.searchsorted(offsets, source_positions[(starts + ends) // 2], "right")
            - 1
        )

        order = np.lexsort((passages, rows))
        rows, passages, edits, starts, ends = (
            array[order] for array in (rows, passages, edits, starts, ends)
        )
        is_first = np.zeros(len(rows) + 1, bool)
        is_first[run_offsets(rows, passages)] = True
        group_offsets = run_offsets(rows, self._items[passages])
        rows, items = (
            rows[group_offsets[:-1]],
            self._items[passages[group_offsets[:-1]]],
        )

        def to_text_offsets(positions: np.ndarray) -> np.ndarray:
            text_starts = offsets[rows] + self._rule.max_edits + 1
            return (
                np.clip(
                    source_positions.take(positions, mode="clip"),
                    text_starts,
                    offsets[rows + 1],
                )
                - text_starts
            )

        fields = [
            self._ids.take(items),
            row_sums(is_first, group_offsets) / self._passages_of_item[items],
            np.minimum.reduceat(edits, group_offsets[:-1]),
            to_text_offsets(np.minimum.reduceat(starts, group_offsets[:-1])),
            to_text_offsets(np.maximum.reduceat(ends, group_offsets[:-1])),
        ]
        leaks = pa.StructArray.from_arrays(fields, type=self.leaks_type.value_type)
        return to_list_array(leaks, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the texts as lowercase code points, collapsing each non-alphanumeric run to one space.

        Separators between texts exceed the edit budget, so no match can span one. Also returns the
        pre-normalization position of each code point and of the separator before each text.
        """
        separator = " " * (self._rule.max_edits + 1)
        codes = self._folding.take(
            code_points(separator.join(["", *texts, ""])), mode="clip"
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64) + len(separator)
        )
        keep_mask = codes != _BLANK
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        separator_positions = offsets[:, None] + np.arange(len(separator))
        codes[separator_positions], keep_mask[separator_positions] = _FENCE, True
        source_positions = np.flatnonzero(keep_mask)
        return codes[source_positions], source_positions, offsets

    def _whole_lines(
        self, texts: Sequence[str], codes: np.ndarray, source_positions: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (passage, edits, end position) for each short item equal to one or more consecutive lines."""
        if not self._short_passages:
            return
        separator = "\n" * (self._rule.max_edits + 1)
        line_breaks = np.flatnonzero(
            np.isin(code_points(separator.join(["", *texts, ""])), _LINE_BREAKS)
        )
        alnum_positions = np.flatnonzero((codes != _BLANK) & (codes != _FENCE))
        line_offsets = np.unique(
            np.searchsorted(source_positions[alnum_positions], line_breaks)
        )
        starts = alnum_positions[line_offsets[:-1]]
        ends = alnum_positions[line_offsets[1:] - 1] + 1
        line_indices = np.arange(len(starts))
        counts = np.searchsorted(ends, starts + self._rule.min_chars) - line_indices
        for start, end in zip(
            np.repeat(starts, counts).tolist(),
            ends[concat_ranges(line_indices, counts)].tolist(),
        ):
            for passage in self._short_passages.get(codes[start:end].tobytes(), ()):
                yield passage, 0, end

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self._rule.q + 1, 0), np.uint32)
        for offset in range(self._rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes >> np.uint32(32 - self._bucket_bits)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the diagonals and item positions of shared q-grams, in batches that overlap by a full match length."""
        buckets = self._buckets(codes)
        positions = np.flatnonzero(self._is_used.take(buckets))
        bucket_starts = self._bucket_offsets[buckets[positions]]
        counts = self._bucket_offsets[buckets[positions] + 1] - bucket_starts
        for start, end in slice_bounds(counts, HITS_AT_ONCE):
            overlap_end = (
                positions[end - 1] + self._rule.passage_chars + self._rule.max_edits
            )
            batch = slice(start, np.searchsorted(positions, overlap_end))
            item_positions = self._places[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            yield np.repeat(
                positions[batch], counts[batch]
            ) - item_positions, item_positions

    def _regions(self, diagonals: np.ndarray, item_positions: np.ndarray) -> np.ndarray:
        """Return the (band, passage) pairs that meet the q-gram threshold, packed as `band << 32 | passage`."""
        half_bands = diagonals // self._half_band
        regions = []
        for bands in (half_bands & ~1, (half_bands - 1) | 1):
            hits = np.append(np.sort(bands << 32 | item_positions), 2**62)
            starts = hits[:-1] & 0xFFFFFFFF
            # Distance from each hit to the one that would reach the required q-gram count in its band.
            spans = (
                hits.take(
                    np.arange(-1, len(starts) - 1) + self._needed[starts], mode="clip"
                )
                - hits[:-1]
            )
            candidates = np.flatnonzero(
                spans <= self._rule.passage_chars - self._rule.q
            )
            first_passages = np.searchsorted(
                self._ends, starts[candidates] + spans[candidates] + self._rule.q
            )
            counts = np.maximum(
                np.searchsorted(self._starts, starts[candidates], "right")
                - first_passages,
                0,
            )
            regions.append(
                np.repeat(hits[candidates] - starts[candidates], counts)
                | concat_ranges(first_passages, counts)
            )
        return np.union1d(*regions)

    def _align(self, codes: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return the passage, edit distance and end position of matching regions. `costs` has one row per diagonal."""
        passages = regions & 0xFFFFFFFF
        width = 2 * self._half_band
        height = self._rule.passage_chars
        starts = self._starts[passages]
        lengths = (self._ends - self._starts)[passages]
        band_starts = starts + (regions >> 32) * self._half_band
        text_codes = codes.take(
            band_starts + np.arange(height + width)[:, None], mode="clip"
        )
        passage_codes = self._codes.take(
            starts + np.arange(height)[:, None], mode="clip"
        )
        costs = np.zeros((width, len(regions)), np.int32)
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        for row in range(height):
            next_costs = costs + (text_codes[row : row + width] != passage_codes[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - diagonals) + diagonals,
                costs,
            )
        edits = costs.min(axis=0)
        ends = band_starts + lengths + costs.argmin(axis=0)
        return np.stack([passages, edits, ends])[:, edits <= self._rule.edits(lengths)]
