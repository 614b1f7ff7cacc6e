"""PII detection for e-mail and IP addresses, card and phone numbers, and listed names."""

from collections.abc import Sequence
from typing import NamedTuple

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
NAME = "name"

# Every identifier in IDENTIFIER_KINDS contains this pattern, so most texts can skip the full scan.
PREFILTER_PATTERN = r"@|[0-9][\x20().-]*[0-9]"


class Span(NamedTuple):
    """A range of code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


class IdentifierFinder:
    """Finds all ``IDENTIFIER_KINDS``, plus case-insensitive whole-word matches of ``names``."""

    def __init__(self, names: Sequence[str] = ()):
        # A match that fails after its leading run of characters would also fail from any position
        # in that run. (*SKIP) resumes after the run, keeping the search linear on very long words.
        searches = [
            (
                "email",
                r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
                "@",
                bool,
            ),
            ("ip", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", ".", _is_ip_address),
            ("card", r"[0-9](?:[\x20-]?[0-9])+", "", _is_card),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone),
        ]
        longest_first = sorted(filter(None, names), key=len, reverse=True)
        if longest_first:
            names_pattern = "|".join(map(regex.escape, longest_first))
            searches.append((NAME, rf"(?i)(?<!\w)(?:{names_pattern})(?!\w)", "", bool))
        self._searches = [
            (kind, regex.compile(pattern), *rest) for kind, pattern, *rest in searches
        ]

    def find(self, text: str) -> list[Span]:
        """Return each kind's leftmost non-overlapping matches, dropping those that are invalid."""
        return [
            Span(kind, *match.span())
            for kind, pattern, required_substring, is_valid in self._searches
            if required_substring in text
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]


def normalize_entity(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key for a span, ignoring case and digit grouping."""
    entity = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(entity) if span.kind in ('card', 'phone') else entity.lower()}"
