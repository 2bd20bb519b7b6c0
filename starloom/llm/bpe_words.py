"""BPE pre-tokenization: splitting text into words with vectorized operations on character classes."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex

from starloom.llm.arrays import code_points, lengths_to_offsets

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# The split regex that tokenizer files use for the mode that drops whitespace.
BARE_WORD_PATTERN = "|".join(
    [*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into words: English contractions and runs of letters, numbers or other visible characters.

    With `keeps_space`, whitespace runs are also words, but their last character is split off or, if it
    is a space, prefixed to the next word. Otherwise, whitespace is dropped and each digit is a word.
    """

    classes: np.ndarray
    keeps_space: bool

    @classmethod
    def of(cls, config: dict | None) -> PreTokenizer:
        """Build a pre-tokenizer from the `pre_tokenizer` section of a tokenizer file."""
        match config:
            case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
                return cls(_character_classes(), keeps_space=True)
            case {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                pattern == BARE_WORD_PATTERN
            ):
                return cls(_character_classes(), keeps_space=False)
        raise ValueError(f"the pre-tokenizer {config} is not supported")

    def split(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points of all words, word offsets into the code points, and text offsets into the words."""
        codes = code_points("".join(texts))
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        classes = self.classes.take(codes)
        is_space = classes == _SPACE
        is_text_start = np.zeros(len(codes) + 1, bool)
        is_text_start[offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        if self.keeps_space:
            last_spaces = np.flatnonzero(
                is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
            )
            is_word_start[last_spaces] = True
            is_word_start[last_spaces + 1] = codes[last_spaces] != ord(" ")
        else:
            is_word_start[:-1] |= classes == _NUMBER

        apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_text_start[matches + i]]
                matches = matches[codes[matches + i] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        if self.keeps_space:
            word_offsets = np.flatnonzero(is_word_start)
            return codes, word_offsets, np.searchsorted(word_offsets, offsets)
        non_space_mask = np.append(~is_space, True)
        text_offsets = np.searchsorted(
            np.flatnonzero(is_word_start & non_space_mask), offsets
        )
        return (
            codes[~is_space],
            np.flatnonzero(is_word_start[non_space_mask]),
            text_offsets,
        )


def _character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for run in regex.finditer(pattern, all_chars):
            classes[run.start() : run.end()] = char_class
    return classes
