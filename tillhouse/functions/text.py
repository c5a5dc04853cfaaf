"""Whitespace trimming and name normalization for matching."""

from __future__ import annotations

import re
import unicodedata
from enum import Enum
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The Unicode blocks of combining diacritical marks.
_ACCENT_BLOCKS = (
    (0x0300, 0x036F),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0xFE20, 0xFE2F),
)
_ACCENTS = (
    "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in _ACCENT_BLOCKS) + "]"
)


def strip_text(column: str) -> Column:
    """Strip leading and trailing whitespace, including tabs and other kinds that `trim` ignores.

    Trimming by a character set is slow, so skip it for text with visible ASCII at both ends.
    """
    text = F.col(column)
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


@cache
def _build_folding_map() -> dict[str, str]:
    """Map composed characters to unaccented NFD forms, and fold final sigma and dotless i."""
    folding_map = {"ς": "σ", "ı": "i"}
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x30000))):
        unaccented = re.sub(_ACCENTS, "", unicodedata.normalize("NFD", char))
        if unaccented and unaccented != char and char == char.lower():
            folding_map[char] = unaccented
    return folding_map


def _decompose_character(char: Column) -> Column:
    """Decompose a character using the folding map, or by code point for Hangul syllables."""
    folding_map = _build_folding_map()
    position = F.instr(F.lit("".join(folding_map)), char)
    mapped = F.get(F.split(F.lit(" ".join(folding_map.values())), " "), position - 1)

    def get_jamo(base: int, count: int, index: Column) -> Column:
        letters = F.lit("".join(map(chr, range(base, base + count))))
        return F.when(index >= 0, F.substr(letters, index.cast("int") + 1, F.lit(1)))

    index = F.ascii(char) - 0xAC00
    lead = index / (21 * 28)
    vowel = index % (21 * 28) / 28
    tail = index % 28 - 1
    jamo = (
        get_jamo(0x1100, 19, lead),
        get_jamo(0x1161, 21, vowel),
        get_jamo(0x11A8, 27, tail),
    )
    syllable = F.when(index.between(0, 19 * 21 * 28 - 1), F.concat_ws("", *jamo))
    return F.coalesce(syllable, mapped, char)


@cache
def _combining_marks() -> str:
    return "".join(filter(unicodedata.combining, map(chr, range(0x20000))))


def _reorder_combining_marks(text: Column) -> Column:
    """Sort the marks on each base character by combining class (Unicode canonical ordering)."""
    marks = _combining_marks()
    classes = "".join(chr(unicodedata.combining(mark)) for mark in f" {marks}")

    def build_sort_key(char: Column, index: Column) -> Column:
        base_position = F.length(F.translate(F.left(text, index + 1), marks, ""))
        combining_class = F.substr(
            F.lit(classes), F.instr(F.lit(marks), char) + 1, F.lit(1)
        )
        return F.struct(base_position, combining_class, index, char.alias("character"))

    ordered = F.sort_array(F.transform(_split_characters(text), build_sort_key))[
        "character"
    ]
    return F.when(text.rlike(r"\p{M}{2}"), F.array_join(ordered, "")).otherwise(text)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def fold_name(name: Column | str) -> Column:
    """Build a match key that ignores case, accents and Unicode composition.

    Spaces and punctuation are significant. The key is a plain string, so it supports hash joins
    and hash aggregation, which an ICU collation does not.
    """

    def decompose(char: Column) -> Column:
        return F.when(F.octet_length(char) <= 1, char).otherwise(
            _decompose_character(char)
        )

    lowered = F.lower(name)
    decomposed = F.array_join(F.transform(_split_characters(lowered), decompose), "")
    # Wrap the text in an array so it is evaluated once, however often the reordering references it.
    folded = F.transform(
        F.array(F.regexp_replace(decomposed, _ACCENTS, "")), _reorder_combining_marks
    )[0]
    is_ascii = F.octet_length(name) == F.length(name)
    return F.when(is_ascii, lowered).otherwise(folded)


class NameMatching(Enum):
    """Strategy for deciding whether two names match."""

    EXACT = "exact"
    IGNORE_CASE_AND_ACCENTS = "ignore-case-and-accents"

    def key(self, column: str) -> Column:
        """Return the match key for the names in `column`."""
        return F.col(column) if self is NameMatching.EXACT else fold_name(column)
