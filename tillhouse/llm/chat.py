"""Format conversations as training text with a loss mask, using columnar byte assembly.

Each turn has five segments: opening, role, separator, text and closing. Offsets are computed from
the segment lengths of a whole batch, and each of the five columns is scattered into a single
preallocated Arrow buffer. Conversations are slices of that buffer.

Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
role or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts are
never split or truncated. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    index_ranges,
    build_list_array,
    lengths_to_offsets,
    get_string_buffers,
    build_string_array,
    slice_by_bytes,
    to_valid_utf8,
)
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.operators.ordering import number_rows_per_group

_FORMATTED_SCHEMA = (
    "conv_id long, part long, n_parts long, n_turns long, text string, "
    "loss_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles whose text contributes to the training loss.

    In a role or text, backslashes are doubled and a delimiter gets a backslash before its last
    character. This prevents content from injecting a turn, and `unescape` restores it exactly.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        delimiters = self.opening, self.separator, self.closing
        if any(len(delim) < 2 or "\\" in delim for delim in delimiters):
            raise ValueError("a control string needs two characters, and no backslash")
        suffixes = tuple(
            delim[start:] for delim in delimiters for start in range(1, len(delim))
        )
        if any(
            a in b or a.startswith(suffixes) for a, b in permutations(delimiters, 2)
        ):
            raise ValueError(
                "no control string may hold another, or begin as any of them ends"
            )

    def escape(self, contents: pa.Array, *extra_delimiters: str) -> pa.Array:
        """Escape backslashes, the opening and closing delimiters, and any `extra_delimiters`."""
        contents = pc.replace_substring(contents, "\\", "\\\\")
        for delim in (self.opening, self.closing, *extra_delimiters):
            contents = pc.replace_substring(
                contents, delim, f"{delim[:-1]}\\{delim[-1]}"
            )
        return contents

    def unescape(self, content: str) -> str:
        """Restore an escaped role or text to its original value."""
        return re.sub(r"(?s)\\(.)", r"\1", content)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one `(role, text)` pair per turn."""
        *turns, remainder = formatted.split(f"{self.closing}\n")
        if remainder or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError("the text was not formatted with this template")
        pairs = (
            turn.removeprefix(self.opening).split(self.separator, 1) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    The result has `conv_id`, `n_turns`, the formatted `text`, and `loss_spans`: the start and end
    code point offsets of each text that contributes to the loss. Each conversation is one row,
    unless it exceeds `turns_per_part` turns. It is then split into `n_parts` rows that can be built
    by separate tasks. Concatenating their texts in `part` order gives the full conversation.
    """
    schema = arrow_schema(_FORMATTED_SCHEMA)

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_part(batches):
            yield pa.record_batch(
                list(_render_parts(batch, bounds, template)), schema=schema
            )

    # Wrap `conv_id` in a struct to make the join key null-safe.
    contents = (to_valid_utf8(name).alias(name) for name in ("role", "text"))
    keyed_turns = turns.select(F.struct("conv_id").alias("key"), "turn", *contents)
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    parts = _assign_parts(keyed_turns, order, turns_per_part).repartition("key", "part")
    ordered = parts.sortWithinPartitions("key", "part", *order)
    projected = ordered.select("key.conv_id", "part", "n_parts", "role", "text")
    return projected.mapInArrow(format_batches, _FORMATTED_SCHEMA)


def _assign_parts(df: DataFrame, order: list, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts`. Only oversized conversations need row numbers."""
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    oversized = materialize_and_broadcast_if_small(
        df.groupBy("key").agg(n_parts).filter(F.col("n_parts") > 1)
    )
    defaults = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized.isEmpty():
        return df.withColumns(defaults)
    numbered = number_rows_per_group(
        lookup_join(df, oversized, ["key"]), ["key"], order, "number"
    )
    multi_part = numbered.withColumn(
        "part", F.floor((F.col("number") - 1) / turns_per_part)
    )
    single_part = lookup_join(df, oversized, ["key"], "left_anti").withColumns(defaults)
    return single_part.unionByName(multi_part.drop("number"))


def _rebatch_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on part boundaries, yielding each batch with its parts' row offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            combined = pa.concat_batches([*pending, batch[row_slice]])
            ids = combined["conv_id"]
            keys = ids.fill_null(0), ids.is_null().cast(pa.int8()), combined["part"]
            key_changed = np.any([np.diff(key.to_numpy()) for key in keys], axis=0)
            part_starts = np.append(0, np.flatnonzero(key_changed) + 1)
            if len(part_starts) > 1:
                yield combined[: part_starts[-1]], part_starts
            pending = [combined[part_starts[-1] :]]
    for last_part in pending:
        yield last_part, np.array([0, len(last_part)])


def _render_parts(
    turns: pa.RecordBatch, bounds: np.ndarray, template: ChatTemplate
) -> Columns:
    segments = [
        pa.repeat(template.opening, len(turns)),
        template.escape(turns["role"], template.separator),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns["text"]),
        pa.repeat(f"{template.closing}\n", len(turns)),
    ]
    stride, text_segment = len(segments), 3
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_func(segment) for segment in segments]).ravel()
        )
        for length_func in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        data, offsets = get_string_buffers(segment)
        output[index_ranges(byte_offsets[index:-1:stride], np.diff(offsets))] = data

    loss_rows = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(template.loss_roles, pa.string()))
    )
    part_start = char_offsets[
        bounds[np.searchsorted(bounds, loss_rows, side="right") - 1] * stride
    ]
    span_bounds = [
        char_offsets[loss_rows * stride + text_segment + i] - part_start for i in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return (
        *turns.select(["conv_id", "part", "n_parts"]).take(bounds[:-1]).columns,
        np.diff(bounds),
        build_string_array(buffer, byte_offsets[bounds * stride]),
        build_list_array(spans, np.searchsorted(loss_rows, bounds)),
    )
