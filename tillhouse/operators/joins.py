"""Join helpers for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import find_duplicate_keys
from tillhouse.sources.folders import checkpointed

# Maximum rows of keys or ids for an explicit broadcast hint. All other joins are left to
# Spark, which broadcasts a side only below its auto-broadcast threshold.
MAX_BROADCAST_ROWS = 200_000
# Maximum number of 64-bit values packed into those rows for a broadcast (64 MB).
MAX_PACKED_NUMBERS = 1 << 23
# Below this size, shuffling a table costs less than the extra jobs that would avoid it.
MIN_BYTES_TO_NARROW = 256 << 20
# Below this size, shuffling full rows costs less than prefiltering on their keys.
MIN_BYTES_TO_SIFT = 8 << 20

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table of any size with few rows per key.

    Adaptive query execution (AQE) splits skewed partitions only if the join has its own shuffles,
    that is, if no upstream or downstream aggregate shares its partitioning. Adding a hash of the
    key to the join key guarantees this without changing which rows match.
    """
    key_hash = F.hash(*key)
    hashed_rows, hashed_table = (
        df.withColumn(_KEY_HASH, key_hash) for df in (rows, table)
    )
    return hashed_rows.join(hashed_table, [*key, _KEY_HASH], how).drop(_KEY_HASH)


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows`, an upper bound on the row count, is within the limit."""
    return F.broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def materialize_and_broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table that is expected to be small, and add a broadcast hint if it is.

    Spark estimates an aggregate of a large table to be large, and would shuffle the entire other
    side of a join before learning the actual size.
    """
    table = checkpointed(table)
    return broadcast_if_small(table, table.count())


def filter_by_ids(
    rows: DataFrame, id_col: Column, ids: DataFrame, how: str
) -> DataFrame:
    """Filter wide rows with a `left_semi` or `left_anti` join to a single column of integer ids.

    The rows are shuffled only if there are more than `MAX_PACKED_NUMBERS` ids.
    """
    ids = checkpointed(ids.select(ids[0].cast("long").alias("id")))
    return _join_packed_ids(rows, id_col.cast("long"), ids, ids.count(), how)


def _join_packed_ids(
    rows: DataFrame, id_col: Column, ids: DataFrame, n_ids: int, how: str
) -> DataFrame:
    """Join on ids, packing them into arrays if that brings them within the broadcast limit.

    A broadcast id takes 8 bytes in an array, compared with about 50 as a separate row.
    """
    if not MAX_BROADCAST_ROWS < n_ids <= MAX_PACKED_NUMBERS:
        return rows.join(broadcast_if_small(ids, n_ids), id_col == ids[0], how)
    row_bucket, id_bucket = (
        F.pmod(F.hash(col), F.lit(MAX_BROADCAST_ROWS)) for col in (id_col, ids[0])
    )
    packed = ids.groupBy(id_bucket.alias("slot")).agg(
        F.collect_set(ids[0]).alias("numbers")
    )
    join_condition = (row_bucket == packed["slot"]) & F.array_contains(
        packed["numbers"], id_col
    )
    return rows.join(F.broadcast(packed), join_condition, how)


def is_large(table: DataFrame) -> bool:
    """Return whether a stored table is large enough to justify extra jobs to avoid a shuffle."""
    return _estimate_size_bytes(table) >= MIN_BYTES_TO_NARROW


def should_prefilter(*tables: DataFrame) -> bool:
    """Return whether stored tables are large enough to justify shuffling only their keys first."""
    return sum(map(_estimate_size_bytes, tables)) >= MIN_BYTES_TO_SIFT


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class KeyHashFilter:
    """Scan-time filter that splits a table into candidate key matches and definite non-matches.

    Keys are compared by hash. There are no false negatives, but false positives are possible, so
    candidates still need an exact comparison. If `hashes` is None, as happens with more than
    `MAX_PACKED_NUMBERS` keys, every row is a candidate. Key types must match across all tables.
    """

    key: Sequence[str]
    hashes: DataFrame | None = None
    n_hashes: int = 0

    @classmethod
    def of_hashes(cls, key: Sequence[str], hashes: DataFrame) -> KeyHashFilter:
        """Build a filter for keys whose `xxhash64` is in the single column of `hashes`."""
        hashes = checkpointed(hashes.toDF(_KEY_HASH))
        n_hashes = hashes.count()
        return (
            cls(key, hashes, n_hashes) if n_hashes <= MAX_PACKED_NUMBERS else cls(key)
        )

    @classmethod
    def of_repeats(cls, key: Sequence[str], *tables: DataFrame) -> KeyHashFilter:
        """Build a filter for duplicate keys in the union of the stored tables."""
        if not should_prefilter(*tables):
            return cls(key)
        hashes = (table.select(F.xxhash64(*key).alias(_KEY_HASH)) for table in tables)
        duplicates = find_duplicate_keys(reduce(DataFrame.union, hashes), [_KEY_HASH])
        return cls.of_hashes(key, duplicates.select(_KEY_HASH))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives."""
        return rows if self.hashes is None else self._sift(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the definite non-matches, the complement of `caught`."""
        return rows.limit(0) if self.hashes is None else self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        hashes = self.hashes.toDF(_KEY_HASH)
        return _join_packed_ids(rows, F.xxhash64(*self.key), hashes, self.n_hashes, how)


def filter_by_keys(
    table: DataFrame, keys: DataFrame, how: str, n_keys: int | None = None
) -> DataFrame:
    """Filter a stored table with a `left_semi` or `left_anti` join to stored keys of the same type.

    Unmatched rows are shuffled only if there are more than `MAX_PACKED_NUMBERS` keys.
    Pass `n_keys` to skip counting the keys.
    """
    if (keys.count() if n_keys is None else n_keys) <= MAX_BROADCAST_ROWS:
        return table.join(F.broadcast(keys), keys.columns, how)
    key_filter = KeyHashFilter.of_hashes(keys.columns, keys.select(F.xxhash64("*")))
    joined = key_filter.caught(table).join(keys, keys.columns, how)
    return (
        joined.unionByName(key_filter.passed(table)) if how == "left_anti" else joined
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a stored table for a join with a batch, whose `keys` should be cheap to count.

    If the table is large and the batch has at most `MAX_PACKED_NUMBERS` rows, rows whose key hash
    is not in the batch are dropped during the scan, so the full table is never shuffled. Otherwise
    the table is returned unchanged.
    """
    if not is_large(table) or (n_keys := keys.count()) > MAX_PACKED_NUMBERS:
        return table
    hashes = keys.to(table.select(*keys.columns).schema.toNullable()).select(
        F.xxhash64("*")
    )
    key_hash = F.xxhash64(*(table[name] for name in keys.columns))
    return _join_packed_ids(
        table, key_hash, hashes.toDF(_KEY_HASH), n_keys, "left_semi"
    )


def absent_from(
    rows: DataFrame, table: DataFrame, key: Sequence[str], by_place: bool = False
) -> DataFrame:
    """Return the stored rows whose key is not in `table` (an anti join).

    With `by_place`, file-backed rows are tracked by position, so only their keys are shuffled.
    `rows` must then come directly from a Parquet table: it may be filtered, but not joined or
    aggregated.
    """
    prefiltered = prefilter_by_keys(table, rows.select(*key))
    if (
        by_place
        and should_prefilter(rows)
        and should_prefilter(table)
        and rows.inputFiles()
    ):
        return _bitmap_anti_join(rows, prefiltered, key)
    return rows.join(prefiltered, list(key), "left_anti").select(*rows.columns)


def _bitmap_anti_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag matches in a bitmap (2,048 bits per broadcast row) and drop them in a second scan."""
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    indexed = rows.select("*", file_hash.alias("_file"), row_index.alias("_place"))
    block_index = F.shiftright("_place", 11).alias("_block")
    word_index = F.shiftright("_place", 6)
    bitmask = F.expr("shiftleft(1L, int(_place % 64))")
    matched = indexed.join(table, list(key), "left_semi")
    words = matched.groupBy("_file", block_index, word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    bitmap = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "_marks"
    )
    block_bitmaps = materialize_and_broadcast_if_small(
        words.groupBy("_file", "_block").agg(bitmap)
    )
    joined = indexed.select("*", block_index).join(
        block_bitmaps, ["_file", "_block"], "left"
    )
    bits = F.coalesce(F.try_element_at("_marks", word_index), F.lit(0))
    return joined.filter(bits.bitwiseAND(bitmask) == 0).select(*rows.columns)
