"""Store the token ids of a corpus as searchable binary shards.

A store is a directory. `shards/` has one zstd-compressed Parquet file per shard, whose single row
holds a wavelet matrix of the shard's tokens and the ids and lengths of its documents. `parts/`
records the global token offset of each write partition. It is written last, so its presence marks
the store as complete. All I/O goes through Spark, so any file system works and task retries do
not leave duplicates.

Documents are sorted by `doc_id` ascending, nulls first, and each is terminated by `end_id`. A null
or empty text encodes to just `end_id`. Rows with duplicate ids are all written consecutively,
ordered by text hash. Documents are never split, so a shard may exceed its target size by up to one
document. Other columns are ignored. Empty input produces a store with no shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    arrow_schema,
    build_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    use_small_batches,
    to_valid_utf8,
)
from tillhouse.llm.tokenizing import BatchEncoder
from tillhouse.llm.wavelet import BitPlane, WaveletMatrix
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import temporary_settings

_SHARDS_SCHEMA = (
    "part int, start_in_part long, n_tokens long, "
    "doc_ids array<long>, doc_lengths array<long>, planes array<binary>"
)
_PARTS_SCHEMA = "part int, part_start long"
_ENCODED_BYTES = 8 << 20
# Larger partitions improve the encoder's cache hit rate and produce fewer undersized shards.
# Small Arrow batches keep the memory use of the Python workers low.
_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_ENCODED_BYTES * 3 // 4),
}


class _TokenBatch(NamedTuple):
    """Consecutive documents and their tokens."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    tokens: np.ndarray


class Shard(NamedTuple):
    """A deserialized shard. Document `i` spans matrix positions `bounds[i]:bounds[i + 1]`."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. `start` and `position` are global offsets in the token stream."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `start` and `token_ids` of every document."""

        def decode_documents(shard: Shard) -> Columns:
            tokens = build_list_array(
                shard.matrix.tokens().astype(np.int32), shard.bounds
            )
            return shard.doc_ids, shard.start + shard.bounds[:-1], tokens

        return self.map_shards(
            decode_documents, "doc_id long, start long, token_ids array<int>"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, end)`, decoding only that range."""

        def decode_range(shard: Shard) -> Columns:
            local_start, local_end = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(local_start, local_end)
            return shard.start + positions, shard.matrix.access(positions)

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self.map_shards(decode_range, "position long, token int", overlaps_range)

    def token_counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the `count` of each given `token`, using two rank queries per shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Columns:
            return unique_tokens, [
                shard.matrix.rank(token, shard.bounds[-1:])[0]
                for token in unique_tokens
            ]

        shard_counts = self.map_shards(count_tokens, "token int, count long")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard) -> Columns:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return (
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
            )

        return self.map_shards(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def map_shards(
        self,
        func: Callable[[Shard], Columns],
        schema_ddl: str,
        where: Column | str = "true",
    ) -> DataFrame:
        """Map each shard to rows with `func`. `where` filters shards on `start` and `n_tokens`."""
        use_small_batches(self.spark)
        schema = arrow_schema(schema_ddl)

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    planes = tuple(
                        BitPlane.from_bytes(plane.as_py()) for plane in row["planes"]
                    )
                    matrix = WaveletMatrix(row["n_tokens"].as_py(), planes)
                    offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                    shard = Shard(
                        row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                    )
                    yield pa.record_batch(list(func(shard)), schema=schema)

        partition_offsets = self.spark.read.schema(_PARTS_SCHEMA).parquet(
            f"{self.folder}/parts"
        )
        shards = self._shards().join(
            broadcast_if_small(partition_offsets, partition_offsets.count()), "part"
        )
        shards_with_start = shards.withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )
        return shards_with_start.filter(where).mapInArrow(map_batches, schema_ddl)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    specials_as_text: bool = False,
) -> TokenStore:
    """Tokenize the documents with the given tokenizer definition and write them to a new store."""
    use_small_batches(docs.sparkSession)
    schema = arrow_schema(_SHARDS_SCHEMA)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for shard in _rebatch_into_shards(
            _encode_batches(batches, tokenizer_json, specials_as_text, end_id),
            shard_tokens,
        ):
            planes = [
                plane.to_bytes() for plane in WaveletMatrix.of(shard.tokens).planes
            ]
            row = None, start, len(shard.tokens), shard.doc_ids, shard.lengths, planes
            yield pa.record_batch([[value] for value in row], schema=schema)
            start += len(shard.tokens)
        pa.default_memory_pool().release_unused()

    # Salt the sort key with the source partition id so duplicate rows can span range partitions.
    source_partition = F.spark_partition_id().alias("origin")
    texts = docs.select("doc_id", to_valid_utf8().alias("text"), source_partition)
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"), "origin").drop("origin")
    shards = sorted_texts.mapInArrow(build_shards, _SHARDS_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with temporary_settings(docs.sparkSession, _TASK_SETTINGS):
        shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
            f"{folder}/shards"
        )

    store = TokenStore(docs.sparkSession, folder)
    token_count = F.sum("n_tokens")
    start_offset = F.sum(token_count).over(Window.orderBy("part")) - token_count
    partition_offsets = (
        store._shards().groupBy("part").agg(start_offset.alias("part_start"))
    )
    partition_offsets.write.parquet(f"{folder}/parts")
    return store


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    specials_as_text: bool,
    end_id: int,
) -> Iterator[_TokenBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or BatchEncoder(tokenizer_json, specials_as_text)
        id_type = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
        for chunk in slice_by_bytes(batch["text"], _ENCODED_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            tokens = np.insert(ids.astype(id_type, copy=False), offsets[1:], end_id)
            yield _TokenBatch(
                batch["doc_id"][chunk].to_pylist(), np.diff(offsets) + 1, tokens
            )


def _rebatch_into_shards(
    batches: Iterable[_TokenBatch], shard_tokens: int
) -> Iterator[_TokenBatch]:
    """Regroup documents into shards, ending each with the document that reaches `shard_tokens`."""
    doc_ids = []
    lengths = np.empty(0, np.int64)
    tokens = np.empty(0, np.uint8)
    for batch in batches:
        doc_ids = doc_ids + batch.doc_ids
        lengths = np.append(lengths, batch.lengths)
        tokens = np.append(tokens, batch.tokens)
        while len(tokens) >= shard_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, shard_tokens)
            yield _TokenBatch(
                doc_ids[:n_docs], lengths[:n_docs], tokens[: offsets[n_docs]]
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            tokens = tokens[offsets[n_docs] :]
    if doc_ids:
        yield _TokenBatch(doc_ids, lengths, tokens)
