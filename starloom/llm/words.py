"""Vectorized word tokenization and shingling, using 64-bit hashes of UTF-8 bytes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to `uint64` with SplitMix64, a bijective mixer with full avalanche."""
    state = values.view(np.uint64) + _STEP
    state ^= state >> np.uint64(30)
    state *= _FIRST_FACTOR
    state ^= state >> np.uint64(27)
    state *= _SECOND_FACTOR
    state ^= state >> np.uint64(31)
    return state


def word_hashes(
    texts: pa.Array, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the word hashes and per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. With `split_punctuation`, each
    ASCII punctuation mark is a separate token.
    """
    data, offsets = from_binary_array(pc.ascii_lower(texts))
    is_non_space = (data != 32) & ((data < 9) | (data > 13))
    is_word_byte = (
        is_non_space & ~_IS_PUNCTUATION[data] if split_punctuation else is_non_space
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_non_space & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_non_space & ~continues_word[1:])
    return _hash_spans(data, starts, inclusive_ends + 1 - starts), np.searchsorted(
        starts, offsets
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and per-text offsets.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    hashes, word_offsets = word_hashes(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    word_counts = np.diff(word_offsets)
    padded[concat_ranges(text_starts, word_counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _STEP
        rolling_hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mixed(rolling_hashes[concat_ranges(text_starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mixed(
        byte_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_span_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_span_indices] - 1) // 8
    span_indices = np.repeat(long_span_indices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    extra_chunks = (
        byte_windows[starts[span_indices] + chunk_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(hashes, span_indices, mixed(extra_chunks ^ mixed(chunk_offsets)))
    return mixed(hashes)
