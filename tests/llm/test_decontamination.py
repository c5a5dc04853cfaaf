from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    index_by_id,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
)
from tillhouse.llm.alignment import GAP, MATCH, MISMATCH, align
from tillhouse.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_benchmark_matches,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            pair_score = MATCH if item_word == passage_word else MISMATCH
            row.append(
                max(0, prev_row[j] + pair_score, prev_row[j + 1] + GAP, row[j] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item, int), np.array(passage, int))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_matches_equal_brute_force_alignment(spread_spark):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(8)]
    passages = [
        apply_random_edits(rng, item, len(item.split()) * n // 20)
        for item in items
        for n in (0, 2, 5)
    ]
    passages += [
        f"{items[0]} {generate_text(rng, 300)} {items[1]}",
        " ".join(items[2].split()[:5]),
        "",
    ]
    texts = [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
        for passage in passages
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item.split(), text.split()))
        >= MatchConfig().min_score(len(item.split()))
    }
    benchmark = create_df(spread_spark, enumerate(items), BENCHMARK_SCHEMA)
    matches = find_benchmark_matches(documents(spread_spark, texts), benchmark)
    assert len(expected) >= 24
    assert sorted(
        row_multiset(matches.select("doc_id", "item_id", "score")).elements()
    ) == sorted(expected)


def test_detects_heavily_edited_copies(spark):
    # The benchmark item and its corrupted copies are synthetic.
    item = [f"w{n}" for n in range(60)]
    copies = [
        ["x" if n % 3 == 2 else word for n, word in enumerate(item[:39])],
        ["x" if n % 3 == 0 and n else word for n, word in enumerate(item[:39])],
        ["x" if n % 2 else word for n, word in enumerate(item)],
        [token for word in item for token in (word, "x")],
        item[::2],
    ]
    benchmark = create_df(spark, [(0, " ".join(item))], BENCHMARK_SCHEMA)
    matches = find_benchmark_matches(documents(spark, map(" ".join, copies)), benchmark)
    expected = {
        (n, reference_alignment_score(item, copy)): 1 for n, copy in enumerate(copies)
    }
    assert row_multiset(matches.select("doc_id", "score")) == expected


def test_detects_frequent_items_regardless_of_case_and_script(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    chinese_item = "下列哪一个行星距离太阳最近并且没有卫星"
    quoted_upper = "“" + ", ".join(item.upper().split()) + "”"
    texts = [
        f"é {generate_text(rng, 20)} {quoted_upper * (n % 3 == 0)} {generate_text(rng, 20)}"
        for n in range(90)
    ]
    texts.append(f"问题：{chinese_item}？")
    items = create_df(spark, [(7, item), (8, chinese_item)], BENCHMARK_SCHEMA)
    flags = index_by_id(flag_contaminated(documents(spark, texts), items))
    assert {n for n, row in flags.items() if row.contaminated} == set(range(0, 91, 3))
    assert texts[3][flags[3].start : flags[3].end] == quoted_upper[1:-1]
    assert (flags[3].item_id, flags[3].similarity, flags[90].item_id) == (7, 1.0, 8)
    assert tuple(flags[1]) == (1, False, 0, None, None, None, None, None)


def test_shared_template_causes_no_false_positives_or_negatives(spark):
    rng = random.Random(4)
    template = generate_text(rng, 30)
    questions = [generate_text(rng, 25, "bb") for _ in range(60)]
    items = [f"{template} {suffix}" for suffix in (*questions, *range(60), "")]
    other_question = f"{questions[0].split()[0]} {generate_text(rng, 24, 'bb')}"
    texts = [
        f"{template} {other_question}",
        items[3],
        apply_random_edits(rng, questions[4], 2),
        items[67],
    ]
    docs = documents(spark, texts)
    benchmark = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    matches = find_benchmark_matches(docs, benchmark).select("doc_id", "item_id")
    # The last item is the template alone, which three of the texts contain verbatim.
    assert set(row_multiset(matches)) == {
        (1, 3),
        (2, 4),
        (3, 67),
        (0, 120),
        (1, 120),
        (3, 120),
    }


def test_passage_shared_by_many_items_is_reported_once(spark):
    rng = random.Random(5)
    passages = [generate_text(rng, 60), generate_text(rng, 60, "cc")]
    items = [
        f"{passages[n // 50]} q{n} {generate_text(rng, 8 - (n % 50 == 7), 'bb')}"
        for n in range(100)
    ]
    boundary_excerpt = " ".join(items[20].split()[49:62])
    texts = [
        *passages,
        apply_random_edits(rng, passages[0], 6),
        boundary_excerpt,
        generate_text(rng, 60),
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert row_multiset(matches.select("doc_id", "item_id")) == {
        (0, 7): 1,
        (1, 57): 1,
        (2, 7): 1,
        (3, 20): 1,
    }


def test_edge_case_rows_are_checked_independently(spark):
    item = generate_text(random.Random(3), 25)
    items = [(5, item), (4, item), (4, item), (None, "six short words make this item")]
    items = create_df(
        spark, [*items, (1, None), (2, ""), (3, "word word")], BENCHMARK_SCHEMA
    )
    clean_rows = [(n, text, "k", "r") for n, text in enumerate(ODD_TEXTS)]
    clean_rows += [(None, "ok", None, None)] * 2
    contaminated_rows = [(0, item), (0, item), (None, "six short words make this item")]
    contaminated_rows.append((20, "a " * 99_000 + item))
    schema = "doc_id long, text string, row_key string, row string"
    docs = create_df(spark, clean_rows + contaminated_rows, schema)
    assert row_multiset(decontaminate(docs, items)) == row_multiset(
        create_df(spark, clean_rows, schema)
    )
    flagged_df = (
        flag_contaminated(docs, items)
        .filter("contaminated")
        .select("doc_id", "item_id")
    )
    assert row_multiset(flagged_df) == {(0, 4): 2, (None, None): 1, (20, 4): 1}


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, ["one two three"])
    items = create_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    assert decontaminate(docs, items.limit(0)).count() == 1
    assert flag_contaminated(docs.limit(0), items).count() == 0
