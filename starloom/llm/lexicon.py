"""Weighted lexicon scoring and term matching for potentially obfuscated text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "нһΗ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "уΥ",
}
# Leetspeak digits and symbols that replace letters inside a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Benign phrases containing words that are insults in other contexts.
ALLOWLIST_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# The length factor is 1 at `TYPICAL_WORDS`. Word counts are clamped to at least `SHORTEST_WORDS`.
TYPICAL_WORDS, SHORTEST_WORDS = 100, 25

_HOMOGLYPH_TO_LATIN = {
    char: latin for latin, chars in HOMOGLYPHS.items() for char in chars
}
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS)}]+")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases that suppress matches, and a bias (the log-odds of a text with no matches).

    A term or phrase is one or more whole words. A trailing `*` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    bias: float = -3.0

    def score(self, matches: Mapping[str, int], n_words: int) -> float:
        """Return a score from 0 to 1, given a text's per-term match counts and word count."""
        weighted_sum = sum(
            self.weights[term] * count for term, count in matches.items()
        ) * length_factor(n_words)
        return (1 + math.tanh((self.bias + weighted_sum) / 2)) / 2


def length_factor(n_words: int) -> float:
    """Return the per-match scale factor. It decays as 1/sqrt(length), so padding dilutes abuse only slowly."""
    return math.sqrt(TYPICAL_WORDS / max(n_words, SHORTEST_WORDS))


class TextNormalizer(dict):
    """Normalize obfuscated text, acting as a lazily populated translation table keyed by code point."""

    def __missing__(self, code: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code))
        self[code] = _HOMOGLYPH_TO_LATIN.get(chr(code)) or "".join(
            map(_normalize_character, normalized)
        )
        return self[code]

    def words(self, text: str) -> list[str]:
        """Split into lowercase words, decoding homoglyphs and leetspeak. Accents distinguish words, so are kept."""
        normalized = unicodedata.normalize("NFC", text).translate(self)
        return _LEET_RUN_PATTERN.sub(_decode_leet_run, normalized).split()


class TermMatcher:
    """Match terms and allowlisted phrases in a single pass with an Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            normalized = " ".join(self._folding.words(phrase))
            # "1" is normalized to "i", but it may also stand for "l".
            for variant in {
                normalized.replace("l", "i"),
                normalized.replace("l", "i", 1),
                normalized,
            } - {""}:
                key = f" {variant}" if phrase.endswith("*") else f" {variant} "
                if variant == normalized or key not in self._automaton:
                    self._automaton.add_word(key, (term, len(key), len(variant)))
        self._automaton.make_automaton()

    def matches(self, text: str) -> tuple[Counter[str], int]:
        """Return the per-term match counts outside allowlisted phrases, and the word count."""
        words = self._folding.words(text)
        padded_text = f" {' '.join(words)} "
        hits = []
        is_allowlisted = bytearray(len(padded_text))
        for last_index, (term, key_length, length) in (
            self._automaton.iter(padded_text) if len(self._automaton) else ()
        ):
            start = last_index - key_length + 2
            if term is None:
                is_allowlisted[start : start + length] = b"\1" * length
            else:
                hits.append((term, start, start + length))
        return Counter(
            term for term, start, end in hits if not all(is_allowlisted[start:end])
        ), len(words)


def _normalize_character(char: str) -> str:
    category = unicodedata.category(char)
    if category[0] in "LMN" or char in LEET_SUBSTITUTIONS:
        return _HOMOGLYPH_TO_LATIN.get(char.lower(), char.lower()[0])
    return "" if category == "Cf" else " "


def _decode_leet_run(match: re.Match) -> str:
    """Decode a leetspeak run adjacent to a letter, stripping exclamation marks at word boundaries."""
    before = match.string[match.start() - 1 : match.start()]
    after = match.string[match.end() : match.end() + 1]
    if after.isalpha():
        return (match[0] if before.isalpha() else match[0].lstrip("!")).translate(
            _LEET_TRANSLATION
        )
    return match[0].rstrip("!").translate(_LEET_TRANSLATION if before.isalpha() else {})
