"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is dropped without trying a shorter one. Matching is linear even on very long runs.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `stop` (exclusive)."""

    kind: str
    start: int
    stop: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


_NUMERIC_PATTERNS = (
    ("ip", _IP_RE, _is_ip),
    ("card", _CARD_RE, _is_card),
    ("phone", _PHONE_RE, _is_phone),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and extending left over the local part."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return all matches sorted by start offset. Spans of different kinds may overlap."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in _NUMERIC_PATTERNS:
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)
