"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

A list is a table of effective-dated entries: `list_name`, `pattern`, `action` and `effective_at`.
A pattern is a host, which also matches its subdomains, with an optional path, which also matches
its subpaths. An entry is valid from its date (inclusive) to the date of the list's next entry for
that pattern (exclusive). `block` and `allow` are verdicts. Any other action, such as `remove`, only
expires the previous entry.

Among active entries, precedence goes to the longest host, then the longest path, then `block`, then
the latest entry. For the same list, pattern and timestamp, `block` overrides `allow`, which
overrides other actions. Entries with a null date are valid from the earliest date, and entries with
an invalid pattern are ignored.

The as-of join sorts captures and intervals into one timeline per list and pattern. Its cost scales
with the sum of the two inputs rather than their product, and the timeline of a hot host is spread
over many tasks to avoid skew.

Matching ignores the scheme, userinfo, port, query, fragment and host case. Paths are
percent-decoded, and their empty, `.` and `..` segments are resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.operators.ordering import with_preceding_max
from tillhouse.sources.folders import checkpointed

BLOCK, ALLOW = "block", "allow"
UNLISTED = "unlisted"
INVALID = "invalid_url"
UNDATED = "undated"

# Optional scheme and userinfo, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s:/\\?#]++)(?::[0-9]*+)?([/\\][^?#]*+|(?=[?#]|\s*$))"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_MIN_DATE = "0001-01-01"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build `[valid_from, valid_to)` intervals for each `action` per `list_name` and `rule`.

    A null `valid_to` is open-ended. Consecutive entries with the same action are merged, so a list
    published as a daily full snapshot has only as many intervals as changes.
    """
    host = _extract_host(F.col("pattern"))
    action = F.col("action")
    effective_at = F.coalesce(
        F.col("effective_at").cast("timestamp"), F.to_timestamp(F.lit(_MIN_DATE))
    )
    rule = _build_rule(host, _extract_path_segments(F.col("pattern")))
    deduplicated = (
        entries.filter(host.isNotNull())
        .groupBy("list_name", rule.alias("rule"), effective_at.alias("valid_from"))
        .agg(F.max(F.when(action.isin(BLOCK, ALLOW), action)).alias("action"))
    )
    rule_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    changes = deduplicated.withColumn(
        "repeats", action.eqNullSafe(F.lag(action).over(rule_window))
    )
    changes = changes.filter(~F.col("repeats")).drop("repeats")
    intervals = changes.withColumn("valid_to", F.lead("valid_from").over(rule_window))
    return intervals.filter(action.isNotNull())


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `verdict` and the matching `list_name` and `rule` to rows with `url` and `fetched_at`.

    The verdict is `block`, `allow` or `unlisted`; `invalid_url` if the URL is null or has no host;
    and `undated` if the fetch time is null. All rows are returned, including duplicates. The join
    shuffles entire rows, so drop unneeded wide columns first.
    """
    join_key = _capture_key(captures["fetched_at"], captures["url"])
    keyed_rows = captures.select(join_key.alias("capture"), F.struct("*").alias("row"))
    best_matches = _resolve_matching_entries(keyed_rows.select("capture"), entries)
    verdict = (
        F.when(_extract_host(F.col("capture.url")).isNull(), INVALID)
        .when(F.col("capture.fetched_at").isNull(), UNDATED)
        .otherwise(F.coalesce("winner.action", F.lit(UNLISTED)))
    )
    classified_row = F.col("row").withField("verdict", verdict)
    for name in ("list_name", "rule"):
        classified_row = classified_row.withField(name, F.col("winner")[name])
    return (
        lookup_join(keyed_rows, best_matches, ["capture"], "left")
        .select(classified_row.alias("row"))
        .select("row.*")
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out captures that were blocked at fetch time, leaving the schema unchanged."""
    join_key = _capture_key(captures["fetched_at"], captures["url"])
    best_matches = _resolve_matching_entries(
        captures.select(join_key.alias("capture")), entries
    )
    blocked = best_matches.filter(F.col("winner.action") == BLOCK)
    return captures.join(blocked, join_key == blocked["capture"], "left_anti")


def _capture_key(fetched_at: Column, url: Column) -> Column:
    """Build a null-safe join key from the fields that determine a verdict. It sorts by time."""
    return F.struct(
        fetched_at.cast("timestamp").alias("fetched_at"),
        url.cast("string").alias("url"),
    )


def _resolve_matching_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence active entry, as `winner`, for each matched `capture`."""
    intervals = checkpointed(build_validity_intervals(entries))
    n_labels = F.regexp_count(F.substring_index("rule", "/", 1), F.lit(r"\.")) + 1
    n_segments = F.regexp_count("rule", F.lit("/"))
    max_labels, max_segments = intervals.agg(F.max(n_labels), F.max(n_segments)).first()

    url = F.col("capture.url")
    parsed_urls = captures.select(
        "capture",
        _extract_host(url).alias("host"),
        _extract_path_segments(url).alias("segments"),
    )
    rules = _generate_candidate_rules(
        F.col("host"), F.col("segments"), max_labels or 1, max_segments or 0
    )
    matches = _join_active_intervals(
        parsed_urls.select("capture", F.explode(rules).alias("rule")), intervals
    )
    precedence = F.struct(
        n_labels, n_segments, "action", "valid_from", "list_name", "rule"
    )
    return matches.groupBy("capture").agg(F.max(precedence).alias("winner"))


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each `capture` and `rule` to each list's active interval at fetch time."""
    list_rule_key = F.struct("rule", "list_name").alias("listing")
    rule_lookup = materialize_and_broadcast_if_small(
        intervals.select("rule", list_rule_key).distinct()
    )
    capture_events = (
        lookup_join(candidates, rule_lookup, ["rule"])
        .select("listing", "capture")
        .distinct()
    )
    # An interval start has a null URL, so it sorts before captures with the same timestamp.
    start_key = _capture_key(F.col("valid_from"), F.lit(None)).alias("capture")
    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    timeline = intervals.select(list_rule_key, start_key, interval).unionByName(
        capture_events, True
    )
    forward_filled = with_preceding_max(
        timeline, ["listing"], "capture", "interval", "latest"
    )
    is_expired = F.coalesce(
        F.col("capture.fetched_at") >= F.col("latest.valid_to"), F.lit(False)
    )
    active_matches = forward_filled.filter(
        F.isnull("interval") & F.isnotnull("latest") & ~is_expired
    )
    return active_matches.select("capture", "listing.*", "latest.*")


def _extract_host(url: Column) -> Column:
    host = F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def _extract_path_segments(url: Column) -> Column:
    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        noop_case = F.when(segment.isin("", "."), path)
        return noop_case.when(segment == "..", parent).otherwise(
            F.array_append(path, segment)
        )

    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.aggregate(
        F.split(decoded, r"[/\\]"), F.array().cast("array<string>"), resolve_segment
    )


def _build_rule(host: Column, segments: Column) -> Column:
    return F.concat_ws("/", host, segments)


def _generate_candidate_rules(
    host: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Generate every rule that would match a URL, up to the longest listed host and path."""
    label_counts = F.sequence(F.lit(1), F.lit(max_labels))
    dot = F.lit(".")
    domains = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    hosts = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.array_distinct(domains)
    )
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

    def build_path_prefix_rules(domain: Column) -> Column:
        return F.transform(
            depths, lambda depth: _build_rule(domain, F.slice(segments, 1, depth))
        )

    return F.when(
        host.isNotNull(), F.flatten(F.transform(hosts, build_path_prefix_rules))
    )
