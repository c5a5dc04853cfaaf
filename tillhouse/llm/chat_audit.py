"""Checksums of formatted conversations, used to verify that no turn was lost or wrongly masked."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_BYTES, arrow_schema, slice_by_bytes
from tillhouse.llm.chat import ChatTemplate

_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
_ROWS_PER_BATCH = 4096


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row of checksums per conversation, using only its formatted text and loss mask.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Partial SHA-256 digests cannot be
    merged, so all parts of a split conversation stream through one task, one slice at a time.
    """
    schema = arrow_schema(_DIGESTS_SCHEMA)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b[rows] for b in batches for rows in slice_by_bytes(b["text"], SLICE_BYTES)
        )
        parts = (part for rows in slices for part in rows.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        digests = (
            (conv_id, *_compute_digest(group, template))
            for conv_id, group in conversations
        )
        for rows in batched(digests, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    single_part = formatted.filter(F.col("n_parts") == 1)
    multi_part = formatted.filter(F.col("n_parts") > 1).repartition("conv_id")
    return single_part.union(
        multi_part.sortWithinPartitions("conv_id", "part")
    ).mapInArrow(digest_partition, _DIGESTS_SCHEMA)


def _compute_digest(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
