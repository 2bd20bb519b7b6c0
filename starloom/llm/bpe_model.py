"""A byte-level BPE tokenizer for Arrow string arrays, loaded from a `tokenizer.json` file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    take_rows,
    to_binary_array,
    to_list_array,
)
from starloom.llm.bpe_merges import MergeTable
from starloom.llm.bpe_words import PreTokenizer

_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Substituted for each special token during pre-tokenization. Must split into exactly one word.
_PLACEHOLDER = "x"


@dataclass(frozen=True)
class BpeModel:
    """Tokenizer state for encoding and decoding. Its size depends only on the vocabulary."""

    normalizers: Sequence[Callable[[str], str]]
    splitter: PreTokenizer
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeTable
    special_ids: Mapping[str, int]
    spellings: pa.Array
    joiner: bytes

    @classmethod
    def load(cls, path: str | Path) -> BpeModel:
        """Load a tokenizer file, raising `ValueError` if it uses unsupported settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        pre_tokenizer = PreTokenizer.of(config["pre_tokenizer"])
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if config["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            normalizers=list(_build_normalizers(config["normalizer"], pre_tokenizer)),
            splitter=pre_tokenizer,
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            last_byte_ids=np.array(
                [vocab[char + suffix] for char in alphabet], np.int32
            ),
            merges=MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids=special_ids,
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            joiner=b"" if config["decoder"] else b" ",
        )

    def without_special_tokens(self) -> BpeModel:
        """Return a copy of the model that encodes special token strings as ordinary text."""
        return replace(self, special_ids={})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Merges are applied once per distinct word."""
        segments, special_tokens, text_offsets = self._cut_at_special_tokens(
            texts.to_pylist()
        )
        for normalize in self.normalizers:
            segments = list(map(normalize, segments))
        codes, word_offsets, segment_offsets = self.splitter.split(segments)
        words = to_binary_array(
            codes.view(np.uint8), codes.itemsize * word_offsets
        ).dictionary_encode()
        ids, offsets = self._merged(words.dictionary)

        # Append each special token as an extra word with a single id.
        word_indices = words.indices.to_numpy().astype(np.int64)
        special_indices = np.arange(len(special_tokens))
        word_indices[segment_offsets[list(special_tokens)]] = (
            len(words.dictionary) + special_indices
        )
        offsets = np.concatenate([offsets, len(ids) + special_indices + 1])
        ids, offsets = take_rows(
            np.concatenate([ids, np.array(list(special_tokens.values()), np.int32)]),
            offsets,
            word_indices,
        )
        return to_list_array(ids, offsets[segment_offsets[text_offsets]])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), self.joiner)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _cut_at_special_tokens(
        self, texts: list[str]
    ) -> tuple[list[str], dict[int, int], list[int]]:
        """Split on special tokens, returning segments, special token ids by segment index, and per-text offsets."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        segments, special_tokens, offsets = [], {}, [0]
        for text in texts:
            first, *rest = pattern.split(text) if longest_first else [text]
            segments.append(first)
            for token, next_segment in zip(rest[::2], rest[1::2]):
                special_tokens[len(segments)] = self.special_ids[token]
                segments += [_PLACEHOLDER, next_segment]
            offsets.append(len(segments))
        return segments, special_tokens, offsets

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to UTF-32 encoded words and return the token ids and per-word offsets."""
        utf32_bytes, utf32_offsets = from_binary_array(words)
        utf8_bytes = np.frombuffer(
            utf32_bytes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))[
            utf32_offsets // 4
        ]
        symbols = self.byte_ids[utf8_bytes]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self.last_byte_ids[utf8_bytes[last_byte_idx]]
        return self.merges.apply(symbols, offsets)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or any(map(model.get, _MODEL_OPTIONS)):
        raise ValueError(
            f"only BPE models without {', '.join(_MODEL_OPTIONS)} are supported"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    if any(
        token.get(option)
        for token in config["added_tokens"]
        for option in _ADDED_TOKEN_OPTIONS
    ):
        raise ValueError(
            f"only added tokens without {', '.join(_ADDED_TOKEN_OPTIONS)} are supported"
        )


def _build_normalizers(
    config: dict | None, pre_tokenizer: PreTokenizer
) -> Iterator[Callable[[str], str]]:
    match config:
        case None:
            pass
        case {"type": "Sequence", "normalizers": steps}:
            for step in steps:
                yield from _build_normalizers(step, pre_tokenizer)
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            yield partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Tokenizer files expect per-character lowercasing, but `str.lower` special-cases a word-final sigma.
            yield lambda text: text.replace("Σ", "σ").lower()
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        } if not pre_tokenizer.keeps_space:
            pass
        case _:
            raise ValueError(f"the normalizer {config} is not supported")


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    unused_codes = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(unused_codes)
        )
        for byte in range(256)
    ]
