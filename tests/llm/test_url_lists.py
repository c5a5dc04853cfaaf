from __future__ import annotations

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests.llm.support import row_multiset, index_by_id, create_df
from tillhouse.llm.url_lists import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def reference_action(entries, host, path, fetched_at):
    latest_actions = {}
    precedence = {"remove": 0, "allow": 1, "block": 2}
    for list_name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], precedence[e[2]])
    ):
        if effective_at <= fetched_at:
            latest_actions[list_name, pattern] = action
    matching_rules = []
    for (_, pattern), action in latest_actions.items():
        domain, *segments = pattern.split("/")
        if action != "remove" and f".{host}".endswith(f".{domain}"):
            if path.split("/")[1 : 1 + len(segments)] == segments:
                matching_rules.append((domain.count("."), len(segments), action))
    return max(matching_rules)[2] if matching_rules else "unlisted"


def test_verdicts_match_per_capture_replay_of_list_history(spread_spark):
    rng = random.Random(1)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    actions = ["block", "allow", "remove"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            day(rng.randint(2, 9)),
        )
        for action in actions * 25
    ]
    cases = [
        (host, path, day(n)) for host in hosts for path in paths for n in range(1, 11)
    ]
    captures = [
        (n, f"https://{host}{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(cases)
    ]
    classified_df = classify_captures(
        create_df(spread_spark, captures, CAPTURES_SCHEMA),
        create_df(spread_spark, entries, ENTRIES_SCHEMA),
    )
    expected = {n: reference_action(entries, *case) for n, case in enumerate(cases)}
    assert {n: row.verdict for n, row in index_by_id(classified_df).items()} == expected
    assert set(expected.values()) == {"block", "allow", "unlisted"}


def test_skewed_host_with_long_history_avoids_join_explosion(spread_spark):
    # The verdict flips every two seconds. Joining on host alone would produce 20 billion rows.
    second, host = F.col("id"), F.lit("busy.test")
    entries = spread_spark.range(0, 200_000, 2).select(
        F.lit("x").alias("list_name"),
        host.alias("pattern"),
        F.when(second % 4 == 0, "block").otherwise("allow").alias("action"),
        F.timestamp_seconds(second).alias("effective_at"),
    )
    captures = spread_spark.range(200_000).withColumns(
        {"url": host, "fetched_at": F.timestamp_seconds(second)}
    )
    counts = (
        classify_captures(captures, entries).groupBy(second % 4 < 2, "verdict").count()
    )
    assert set(row_multiset(counts)) == {
        (True, "block", 100_000),
        (False, "allow", 100_000),
    }


def test_validity_intervals_start_only_on_action_changes(spark):
    history = [
        ("block", 1),
        ("block", 1),
        ("block", 2),
        ("remove", 3),
        (None, 4),
        ("block", 5),
    ]
    entries = create_df(
        spark,
        [("x", "A.test/", action, day(n)) for action, n in history],
        ENTRIES_SCHEMA,
    )
    intervals = build_validity_intervals(entries).selectExpr(
        "rule", "day(valid_from)", "day(valid_to)"
    )
    assert row_multiset(intervals) == {("a.test", 1, 3): 1, ("a.test", 5, None): 1}


def test_url_variants_do_not_bypass_blocklist(spark):
    patterns = ["bad.test", "ok.test/a b", "10.0.0.1", "[::1]", "0.2", None, "", "/x"]
    entries = create_df(
        spark, [(None, pattern, "block", None) for pattern in patterns], ENTRIES_SCHEMA
    )
    expected = {
        # The username and password are dummy test credentials.
        "HTTP://me:secret@WWW.Bad.Test.:8080/x?y#z": "block",
        " bad.test ": "block",
        "//bad.test?x": "block",
        "http://bad.test\\@ok.test/": "block",
        "http://ok.test//x/../a%20b/./c": "block",
        "http://10.0.0.1/%zz": "block",
        "http://[::1]:80/": "block",
        "http://" + "a." * 20_000 + "bad.test/" + "p/" * 2000: "block",
        "http://bad.test@ok.test/?bad.test": "unlisted",
        "http://notbad.test/bad.test": "unlisted",
        "http://10.0.0.2": "unlisted",
        "http://": "invalid_url",
        "not a url": "invalid_url",
        "": "invalid_url",
        None: "invalid_url",
    }
    classified_df = classify_captures(
        create_df(spark, [(1, url, day(1)) for url in expected], CAPTURES_SCHEMA),
        entries,
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_classification_preserves_rows_and_passthrough_columns(spark):
    entries = create_df(spark, [("x", "a.test", "block", day(2))], ENTRIES_SCHEMA)
    rows = [
        (None, "a.test", fetched_at, "old", "kept")
        for fetched_at in (day(1), day(2), day(2), None)
    ]
    captures = create_df(spark, rows, f"{CAPTURES_SCHEMA}, rule string, capture string")
    assert row_multiset(
        classify_captures(captures, entries).select("verdict", "rule", "capture")
    ) == {
        ("unlisted", None, "kept"): 1,
        ("block", "a.test", "kept"): 2,
        ("undated", None, "kept"): 1,
    }
    filtered_df = drop_blocked(captures, entries)
    assert filtered_df.columns == captures.columns and filtered_df.count() == 2
    assert drop_blocked(captures, entries.limit(0)).count() == 4
    assert classify_captures(captures.limit(0), entries).count() == 0
