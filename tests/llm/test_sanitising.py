"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    index_by_id,
    documents,
    create_df,
    words,
)
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.sanitising import SanitisationPolicy, sanitise

TEXT_FRAGMENTS = [*"a@.+-_ (é", "1", "25", "256", "0004", "1.2.3", "x@y.z"]
TEXT_FRAGMENTS += ["4111 1111 ", "11111111", "+1 555"]


def plain_identifiers(text):
    def is_luhn_valid(digits):
        weighted_digits = (int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits)))
        return sum(d // 10 + d % 10 for d in weighted_digits) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 12 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=20
    )
)
def test_identifiers_match_reference_regexes(texts):
    assert find_identifiers(pa.array(texts, pa.string())) == list(
        map(plain_identifiers, texts)
    )


def test_long_character_runs_do_not_cause_excessive_backtracking():
    texts = [
        "a" * 500_000 + " @ x@y.z",
        "1" * 500_000 + " 1.2.3.4",
        "0" * 9000 + ".1.2.3",
    ]
    kinds = [
        [span.kind for span in spans] for spans in find_identifiers(pa.array(texts))
    ]
    assert kinds == [["email"], ["ip"], ["ip"]]


def test_sanitised_terms_match_reference_implementation(spread_spark):
    rng = random.Random(1)
    policy = SanitisationPolicy(window=3, max_disclosure=0.7)
    corpus = [words(rng, 25) for _ in range(150)]
    for doc in corpus[:70]:
        person_id = rng.choice([0] * 6 + list(range(1, 12)))
        pos = rng.randrange(25)
        context_word = rng.choice([f"than{person_id}", f"{person_id}q", "er"])
        doc[pos:pos] = [context_word, f"+4912345678{person_id}"]

    def extract_terms(tokens):
        return {
            t
            for w in tokens
            for t in (w.lstrip("+"), w.lstrip("+")[:2] + "*" * (len(w) > 2))
        }

    def find_cooccurrences(doc):
        windows = [
            (w, doc[max(n - 3, 0) : n] + doc[n + 1 : n + 4]) for n, w in enumerate(doc)
        ]
        return {
            (word, term)
            for word, context in windows
            if word[0] == "+"
            for term in extract_terms(context)
        }

    doc_freq = Counter(term for doc in corpus for term in extract_terms(doc))
    cooccurrence_counts = Counter(
        pair for doc in corpus for pair in find_cooccurrences(doc)
    )

    def discloses_entity(entity, term):
        prior = doc_freq[entity[1:]] / len(corpus)
        joint_count = cooccurrence_counts[entity, term]
        return math.log(joint_count / doc_freq[term] / prior) >= -0.7 * math.log(prior)

    def sanitise_document(doc):
        risky_terms = {
            term
            for entity, term in find_cooccurrences(doc)
            if discloses_entity(entity, term)
        }
        replacements = {
            w: "[removed]" if extract_terms([w]) <= risky_terms else f"{w[:2]}*"
            for w in risky_terms
        }
        return " ".join(
            "[phone]" if w[0] == "+" else replacements.get(w, w) for w in doc
        )

    expected = list(map(sanitise_document, corpus))
    actual = index_by_id(
        sanitise(documents(spread_spark, map(" ".join, corpus)), policy)
    )
    assert [actual[n].text for n in range(len(corpus))] == expected
    assert all(
        any(marker in text for text in expected) for marker in ("[removed]", "th*")
    )


def test_redacts_surname_near_email_in_single_document(spark):
    texts = ["write to Quillfeather at q7@mail.example", *["write to us at home"] * 20]
    actual = index_by_id(sanitise(documents(spark, texts)))
    assert [actual[n].text for n in range(21)] == [
        "write to [removed] at [email]",
        *texts[1:],
    ]


def test_redacts_identifying_terms_anywhere_in_entity_documents(spread_spark):
    body = "see you soon " * 10
    expected_by_input = {
        f"Quill {body}q7@mail.example 1.2.3.4": f"[removed] {body}[email] [ip]",
        "Zorn z8@mail.example": "[removed] [email]",
        f"Zorn {body}z8@mail.example": f"[removed] {body}[email]",
        "Vex vex@mail.example": "[removed] [email]",
        f"{body}vex@mail.example": f"{body}[email]",
    }
    actual = index_by_id(
        sanitise(documents(spread_spark, [*expected_by_input, *[body] * 20]))
    )
    assert [actual[n].text for n in range(25)] == [
        *expected_by_input.values(),
        *[body] * 20,
    ]


def test_generalises_term_that_discloses_configured_name(spark):
    texts = ["Émile Roux lives in Smallville", "in Smallville lives ÉMILE ROUX"]
    texts += ["she lives in a town", "Émile Rouxel lives in town"] * 10
    policy = SanitisationPolicy(names=["Émile Roux"], broader={"smallville": "town"})
    actual = index_by_id(sanitise(documents(spark, texts), policy))
    assert actual[0].text == "[name] lives in town"
    assert list(map(tuple, actual[1].spans)) == [
        ("generalised", 3, 13),
        ("name", 20, 30),
    ]
    assert [actual[n].text for n in range(2, 22)] == texts[2:]


def test_preserves_columns_of_edge_case_rows_and_masks_overlapping_spans_once(spark):
    clean_rows = [(n, text, "r", "k") for n, text in enumerate(ODD_TEXTS)]
    filler = "a " * 99_000
    expected_by_input = {
        "1.2.3.4@x.yz": "[email]",
        f"{filler}4111-1111-1111-1111": f"{filler}[card]",
    }
    texts = [*expected_by_input, "1.2.3.4@x.yz"]
    schema = "doc_id long, text string, row string, key string, spans int"
    docs = create_df(
        spark, clean_rows + [(None, text, None, None) for text in texts], schema
    )
    result = sanitise(docs)
    assert result.columns == docs.columns
    redacted_rows = [(None, expected_by_input[text], None, None) for text in texts]
    assert row_multiset(result.drop("spans")) == Counter(clean_rows + redacted_rows)
    assert sanitise(docs.limit(0)).count() == 0
