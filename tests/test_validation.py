"""Tests for trimming, parsing and validating raw rows. All malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import permutations
from unicodedata import normalize

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillhouse.functions.parsing import parse_date, parse_price
from tillhouse.functions.text import fold_name, strip_text
from tillhouse.plans.validation import (
    get_invalid_rows,
    get_rule_violations,
    get_valid_rows,
)
from tillhouse.schema import RAW_FIELDS_SCHEMA


def evaluate(spark, expression, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression.cast("string")).collect())


def test_strip_text_matches_python_strip(spark):
    chars = map(chr, [*range(0x3100), 0xFEFF, 0x1F33F])
    texts = [f"{char}a{char}b{char}" for char in chars]
    texts += ["", " \t\n", "~ ", " ~", "~"]
    assert evaluate(spark, strip_text("text"), texts) == {
        text: text.strip() for text in texts
    }


def test_parse_date(spark):
    valid = {
        "2024-3-7": "2024-03-07",
        "2024-02-29": "2024-02-29",
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
    }
    invalid = [
        "2023-02-29",
        "1500-02-29",
        "0000-01-01",
        "2024",
        "24-01-01",
        "2024-01-01T00:00",
    ]
    invalid += ["2024-001-01", "+2024-01-01", "２０２４-01-01", "2024-13-01", ""]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_date(F.col("text")), expected) == expected


def test_parse_price(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.50",
        "+5.": "5.00",
        "35E-1": "3.50",
        "99999999.994": "99999999.99",
        "0.004" + "9" * 60: "0.00",
        "0" * 60 + "7": "7.00",
        "1" + "0" * 60 + "e-60": "1.00",
        "0." + "0" * 59 + "1e60": "1.00",
        "1e-999999999": "0.00",
        "1e-" + "9" * 400: "0.00",
        "0e999999999999": "0.00",
    }
    invalid = [
        "99999999.995",
        "1e8",
        "1e99999999999",
        "NaN",
        "1_0",
        "4,50",
        "3.2f",
        "٣",
    ]
    invalid += [".", "1e"]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_price(F.col("text")), expected) == expected


def test_fold_name_ignores_only_case_and_accents(spark):
    groups = [
        ["Café", "CAFE", "cafe\N{COMBINING ACUTE ACCENT}", "çÂfÈ"],
        ["ΟΔΟΣ", "οδός", "οδοσ"],
        ["İpek", "ipek"],
        ["Nguyễn", "NGUYEN"],
        ["Ёж", "еж"],
        *(
            [name]
            for name in ("a b", "a  b", "a\N{NO-BREAK SPACE}b", "a b ", "a-b", "ab", "")
        ),
        *([name] for name in ("🌿", "🌱")),
    ]
    keys = evaluate(
        spark, fold_name("text"), [name for group in groups for name in group]
    )
    assert all(len({keys[name] for name in group}) == 1 for group in groups)
    assert len(set(keys.values())) == len(groups)


def test_fold_name_matches_composed_and_decomposed_forms(spark):
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x30000)])
    pairs = [
        (char, decomposed)
        for char in chars
        if (decomposed := normalize("NFD", char)) != char
    ]
    pairs.append(("Yılmaz", "YILMAZ"))
    keys = evaluate(spark, fold_name("text"), [text for pair in pairs for text in pair])
    assert [pair for pair in pairs if keys[pair[0]] != keys[pair[1]]] == []
    assert keys["김"] != keys["길"] and keys["ガ"] != keys["グ"]


def test_fold_name_orders_combining_marks_canonically(spark):
    # Arabic, Hebrew and Thai letters with combining marks. The last Thai mark must not be reordered.
    marks_by_letter = {
        "ب": "\u0651\u064e\u0654",
        "ש": "\u05c1\u05bc\u05b8",
        "ก": "\u0e48\u0e38\u0e31",
    }
    names = [
        f"{letter}{''.join(order)} {letter}{marks[1]}"
        for letter, marks in marks_by_letter.items()
        for order in permutations(marks)
    ]
    keys = evaluate(spark, fold_name("text"), names)
    assert keys == {name: normalize("NFD", name) for name in names}


def test_rows_are_parsed_or_rejected_with_first_violation(spark):
    raw_df = create_df(
        spark,
        f"row_no bigint, {RAW_FIELDS_SCHEMA}",
        [
            (
                1,
                " 007 ",
                "2023-01-15",
                " flat  white ",
                " 4.50 ",
                "\tMill Rd",
                "Ida ",
                "😀" * 255,
            ),
            (2, "a", "2024-02-30", "tea", "abc", "s", "r", "c"),
            (3, "b", "2024-02-03", "tea", "100000000", "s", "r", "c" * 256),
            (4, "c", "2024-02-03", "tea", "1", " ", None, None),
            (5, "d" * 129, "2024-02-03", "tea", "1", "s", "r", "c"),
        ],
    )
    assert_same_rows(
        get_valid_rows(raw_df),
        [
            (
                1,
                "007",
                date(2023, 1, 15),
                "flat  white",
                Decimal("4.5"),
                "Mill Rd",
                "Ida",
                "😀" * 255,
            )
        ],
    )
    assert_same_rows(
        get_invalid_rows(raw_df).select("row_no", "column_name", "reason", "raw_value"),
        [
            (2, "transaction_date", "bad_date", "2024-02-30"),
            (3, "price", "bad_price", "100000000"),
            (4, "store_name", "missing", " "),
            (5, "transaction_id", "too_long", "d" * 129),
        ],
    )
    assert_same_rows(
        get_rule_violations(raw_df).filter("row_no < 4"),
        [
            (2, "transaction_date", "unreadable"),
            (2, "price", "unreadable"),
            (3, "price", "out_of_range"),
            (3, "client_name", "too_long"),
        ],
    )
