"""Patterns, validators and context words for each kind of PII.

Every pattern runs in linear time, so a long run of letters or digits cannot stall a task.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule: `propose` finds candidate spans and `confirm` validates their text.

    `score` is a valid span's score before context adjustment. Spans from a `base` recognizer are
    reported regardless of score.
    """

    kind: str
    propose: CandidateFinder
    score: float
    confirm: Callable[[str], bool] = bool
    base: bool = False


def make_regex_finder(pattern: str, needs: str = "") -> CandidateFinder:
    """Build a finder for leftmost non-overlapping matches that skips texts without the substring `needs`."""
    compiled = re.compile(pattern)
    return lambda text: (
        (match.span() for match in compiled.finditer(text)) if needs in text else ()
    )


def passes_luhn(text: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Return whether the text has a valid IBAN length and mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backward for the local part. A forward search would retry at every letter."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each IBAN match and its space-delimited prefixes, since a trailing uppercase word can match as a group."""
    for match in _IBAN_PATTERN.finditer(text):
        start, end = match.span()
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(text: str) -> bool:
    return _DNI_LETTERS[int(text[:8]) % 23] == text[-1]


RECOGNIZERS = (
    Recognizer("email", _find_email_candidates, 0.85, base=True),
    Recognizer(
        "ip",
        make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        0.6,
        _is_ipv4,
        base=True,
    ),
    Recognizer(
        "card", make_regex_finder(r"[0-9](?:[ -]?[0-9])++"), 0.7, _is_card, base=True
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        0.7,
        _is_phone,
        base=True,
    ),
    # The greedy base patterns consume an adjacent number and then fail validation. These two have bounded lengths.
    Recognizer(
        "card",
        make_regex_finder(r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3})\b"),
        0.6,
        passes_luhn,
    ),
    Recognizer(
        "phone",
        make_regex_finder(
            r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b", needs="("
        ),
        0.6,
    ),
    Recognizer(
        "phone",
        make_regex_finder(
            r"\b(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b"
        ),
        0.3,
    ),
    Recognizer(
        "ip",
        make_regex_finder(
            r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){2,7}(?!\w)", needs=":"
        ),
        0.6,
        _is_ipv6,
    ),
    Recognizer("iban", _find_iban_candidates, 0.85, passes_mod_97),
    Recognizer(
        "ssn",
        make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", needs="-"),
        0.4,
        _is_ssn,
    ),
    Recognizer("dni", make_regex_finder(r"\b[0-9]{8}-?[A-Z]\b"), 0.55, _is_dni),
)

# Positive context words raise a nearby span's score. Negative ones suggest a false positive and lower it.
POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
    "dni": {"dni", "nif", "documento"},
}
NEGATIVE_CONTEXT_WORDS = {
    "version",
    "release",
    "build",
    "section",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "tracking",
}
