"""Corpus table schemas and helpers for reading, deduplicating and sampling rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import first_per_key, find_duplicate_keys

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# For steps that write their result to a table, after which their shuffle files are not needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of classes a classifier can be trained on.
MAX_LABELS = 256
# Sampling hashes are counted in log-scale bins, so a small histogram covers any table size.
_BINS_PER_DOUBLING = 16
_MAX_BINS = 64 * _BINS_PER_DOUBLING
_SAMPLE_KEY_COLUMN = "_ticket"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by the other columns.

    Only the ids are shuffled unless there are duplicates.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if find_duplicate_keys(non_null_df, [id_column]).isEmpty():
        return non_null_df
    return first_per_key(non_null_df, [id_column], [])


def sample_per_label(
    df: DataFrame,
    label_column: str,
    max_per_label: int,
    sample_keys: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return a stratified sample of at most `max_per_label` rows for each non-null label.

    Labels within the limit keep all their rows; larger ones get close to `max_per_label`. Sampling
    depends only on a hash of `sample_keys`. Rows with the same keys and label are deduplicated to
    the one that sorts first, so a hot or null id cannot dominate the sample. Only hashes are
    shuffled unless the sample contains duplicates.
    """
    hashed_df = df.filter(F.col(label_column).isNotNull()).withColumn(
        _SAMPLE_KEY_COLUMN, F.xxhash64(*sample_keys)
    )
    hash_bin = F.floor(
        F.log2(F.shiftrightunsigned(_SAMPLE_KEY_COLUMN, 2) + 1) * _BINS_PER_DOUBLING
    )
    keys_df = hashed_df.groupBy(label_column, _SAMPLE_KEY_COLUMN).agg(
        (F.count("*") > 1).alias("repeats")
    )
    histogram_df = keys_df.groupBy(label_column, hash_bin).agg(
        F.count("*"), F.bool_or("repeats")
    )
    cumulative_counts: Counter = Counter()
    max_bin_by_label, needs_dedup = {}, False
    for label, bin_index, count, has_duplicates in sorted(
        histogram_df.take(MAX_LABELS * _MAX_BINS + 1)
    ):
        cumulative_counts[label] += count
        if cumulative_counts[label] <= max_per_label:
            max_bin_by_label[label] = bin_index
            needs_dedup |= has_duplicates
    if len(cumulative_counts) > MAX_LABELS:
        raise ValueError(f"{label_column} has more than {MAX_LABELS} different values")
    if not max_bin_by_label:
        return df.limit(0)
    cutoffs = F.create_map(
        *(F.lit(part) for entry in max_bin_by_label.items() for part in entry)
    )
    sample_df = hashed_df.filter(hash_bin <= cutoffs[F.col(label_column)])
    return (
        first_per_key(sample_df, [label_column, _SAMPLE_KEY_COLUMN], [])
        if needs_dedup
        else sample_df
    ).drop(_SAMPLE_KEY_COLUMN)
