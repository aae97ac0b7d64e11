"""Regex detection of fixed-format PII: email and IPv4 addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# To scan long runs only once, the email domain is optional and an IP cannot start after a digit.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    A match that fails validation is dropped entirely. Matches of different kinds may overlap.
    """
    spans = [*_find_emails(text)]
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_valid_ipv4),
            ("card", _CARD, _is_valid_card),
            ("phone", _PHONE, _is_valid_phone),
        ):
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    end = 0
    while (at_index := text.find("@", end)) >= 0:
        start, end = text.rfind(" ", end, at_index) + 1, text.find(" ", at_index)
        end = len(text) if end < 0 else end
        yield from (
            Span("email", *m.span()) for m in _EMAIL.finditer(text, start, end) if m[1]
        )


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    luhn_terms = (
        sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15
