"""Detect direct identifiers (PII): email and IP addresses, card and phone numbers, and names.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is dropped, and no part of it is rescanned. Matches of different kinds may overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NAME_KIND = "name"


class Span(NamedTuple):
    """A text span in code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


class _IdentifierPattern(NamedTuple):
    """A regex and its validator. `hint` is a fast prefilter that never misses a valid match."""

    pattern: str
    hint: str
    is_valid: Callable[[str], bool]


def _extract_digits(value: str) -> str:
    return regex.sub(r"[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# `(*SKIP)` resumes the search after a run that failed to match, avoiding quadratic time on long runs.
_IDENTIFIER_PATTERNS = {
    "email": _IdentifierPattern(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", bool
    ),
    "ip": _IdentifierPattern(
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", r"\.[0-9]+\.[0-9]+\.[0-9]", _is_ip_address
    ),
    "card": _IdentifierPattern(
        r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){11}", _is_card
    ),
    "phone": _IdentifierPattern(r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_IDENTIFIER_PATTERNS)


def find_identifiers(texts: pa.Array, names: Sequence[str] = ()) -> list[list[Span]]:
    """Return the identifier spans in each text, ordered by start offset and then by kind.

    `names` are matched as whole words, case-insensitively.
    """
    patterns = dict(_IDENTIFIER_PATTERNS)
    if names := sorted(filter(None, names), key=len, reverse=True):
        alternation = "|".join(map(regex.escape, names))
        patterns[NAME_KIND] = _IdentifierPattern(
            rf"(?i)(?<!\w)(?:{alternation})(?!\w)", "", bool
        )
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, spec in patterns.items():
        pattern = regex.compile(spec.pattern)
        for row in np.flatnonzero(pc.match_substring_regex(texts, spec.hint)):
            matches = pattern.finditer(texts[row].as_py())
            spans[row] += [
                Span(kind, *m.span()) for m in matches if spec.is_valid(m[0])
            ]
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical `kind:value` key: digits only for cards and phones, else lowercased."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
