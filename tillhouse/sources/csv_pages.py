"""Split large CSV files into records in parallel, supporting line breaks in quoted fields.

Each file is split into line-aligned pages. Whether a page starts inside a quoted field depends on
all preceding pages, so each page is first parsed under both assumptions, and the actual state is
resolved from one summary row per page. Only records that span a page boundary need reassembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ends_inside_quotes, split_records
from tillhouse.sources.folders import checkpointed
from tillhouse.sources.inbox import with_text

_PAGE_COLUMNS = ["file", "size", "start", "end"]


def plan_pages(files: DataFrame, page_bytes: int, num_partitions: int) -> DataFrame:
    """Return page metadata for each `file` and `size`. Page text is omitted and read on demand.

    Each row has the page's byte range, the `is_utf8`, `starts_quoted` and `ends_quoted` flags, its
    record fragment count (`n_pieces`), the zero-based index of its `first_record`, and the index
    of the file's `unclosed` record, if any.
    """
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(page_bytes)
    )
    pages = files.withColumn("start", F.explode(start_offsets))
    pages = pages.withColumn("end", F.col("start") + page_bytes).repartition(
        num_partitions
    )
    return checkpointed(
        _resolve_quote_states(with_text(pages)).repartition(num_partitions)
    )


def read_records(pages: DataFrame) -> DataFrame:
    """Return the `file`, `record_no` and `record` text of each record in the given pages.

    A record with an unclosed quote may span most of its file, so it is returned as null instead
    of being reassembled.
    """
    columns = ["file", "record_no", "record"]
    boundary_fragments = _extract_record_fragments(
        pages.filter(F.col("starts_quoted") | F.col("ends_quoted"))
    ).filter("is_part")
    is_closed = ~F.col("record_no").eqNullSafe(F.col("unclosed"))
    sorted_fragments = F.sort_array(
        F.collect_list(F.when(is_closed, F.struct("start", "record")))
    )["record"]
    full_record = F.when(
        F.bool_and(is_closed), F.array_join(sorted_fragments, "")
    ).alias("record")
    reassembled = boundary_fragments.groupBy("file", "record_no").agg(full_record)
    return (
        _extract_record_fragments(pages)
        .filter(~F.col("is_part"))
        .select(columns)
        .union(reassembled)
    )


def read_headers(pages: DataFrame) -> DataFrame:
    """Return the first record of each file."""
    return read_records(pages.filter(F.col("first_record") == 0)).filter(
        F.col("record_no") == 0
    )


def _split_page(starts_quoted: Column) -> Column:
    """Split a page into record fragments, prepending a quote if it starts in a quoted field."""
    return split_records(F.concat(F.when(starts_quoted, '"').otherwise(""), "text"))


def _extract_record_fragments(pages: DataFrame) -> DataFrame:
    exploded = F.posexplode(_split_page(F.col("starts_quoted"))).alias("at", "record")
    fragments = with_text(pages).select(*pages.columns, exploded)
    continues_from_previous = F.col("starts_quoted") & (F.col("at") == 0)
    continues_on_next = F.col("ends_quoted") & (F.col("at") == F.col("n_pieces") - 1)
    return fragments.withColumns(
        {
            "record_no": F.col("first_record") + F.col("at"),
            "record": F.when(
                continues_from_previous, F.substr("record", F.lit(2))
            ).otherwise(F.col("record")),
            "is_part": continues_from_previous | continues_on_next,
        }
    )


def _resolve_quote_states(pages: DataFrame) -> DataFrame:
    """Resolve the quote state at the start and end of each page from one summary row per page.

    A page either preserves its incoming state, toggles it, or resets it to a fixed value. The
    state after a page is therefore the parity of the toggles since the last reset.
    """

    def open_quote_flag(fragments_col: str) -> Column:
        last_fragment = F.coalesce(
            F.try_element_at(fragments_col, F.lit(-1)), F.lit("")
        )
        return ends_inside_quotes(last_fragment).cast("int")

    candidate_splits = pages.withColumns(
        {"outside": _split_page(F.lit(False)), "inside": _split_page(F.lit(True))}
    )
    summaries = candidate_splits.select(
        *_PAGE_COLUMNS,
        F.is_valid_utf8("text").alias("is_utf8"),
        open_quote_flag("outside").alias("opens"),
        open_quote_flag("inside").alias("stays_open"),
        F.size("outside").alias("n_outside"),
        F.size("inside").alias("n_inside"),
    )

    running_window = Window.partitionBy("file").orderBy("start")
    resets_state = F.col("opens") == F.col("stays_open")
    flips_at_reset = F.max(
        F.when(resets_state, F.col("flips") - F.col("opens")).otherwise(0)
    )
    n_fragments = F.when(F.col("starts_quoted"), F.col("n_inside")).otherwise(
        F.col("n_outside")
    )
    n_completed = n_fragments - F.col("ends_quoted").cast("int")
    file_window = Window.partitionBy("file")
    unclosed_record_no = F.when(
        F.max_by("ends_quoted", "start").over(file_window),
        F.sum(n_completed).over(file_window),
    )
    return (
        summaries.withColumn("flips", F.sum("opens").over(running_window))
        .withColumn(
            "ends_quoted",
            (F.col("flips") - flips_at_reset.over(running_window)) % 2 == 1,
        )
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", 1, False).over(running_window)
        )
        .select(
            *_PAGE_COLUMNS,
            "is_utf8",
            "starts_quoted",
            "ends_quoted",
            n_fragments.alias("n_pieces"),
            (F.sum(n_completed).over(running_window) - n_completed).alias(
                "first_record"
            ),
            unclosed_record_no.alias("unclosed"),
        )
    )
