"""Helpers for running NumPy code over Arrow text batches in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per slice. Texts are never split, so a slice may exceed it by one text.
SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that empty texts cannot produce an oversized slice.
_ROW_BYTES = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of Spark columns such as `"doc_id long, text string"`."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    A task holds several off-heap copies of a batch: 125 MB at the default batch size.
    """
    if _BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of `df` to any number of output rows. `text` must not be null."""
    use_small_batches(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(list(func(batch[row_slice])), schema=schema)
        # Release unused memory so an idle worker does not retain it between tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, output_ddl)


def make_text_udf(
    func: Callable[..., Columns], output_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that takes a text and optional extra columns, and returns a struct."""
    use_small_batches(SparkSession.active())
    schema = arrow_schema(output_ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        batches = [pa.record_batch(list(result), schema=schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    udf = F.arrow_udf(apply, output_ddl).asNondeterministic()
    return lambda text, *extra_columns: udf(to_valid_utf8(text), *extra_columns)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous row slices with about `slice_bytes` of text each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // slice_bytes, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def fixed_size_slices(total: int, step: int) -> list[slice]:
    """Return slices of length `step` that cover `total` elements."""
    return [slice(start, start + step) for start in range(0, total, step)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string array's bytes and the string offsets into that view."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets, without copying the bytes."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def get_list_buffers(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and the list offsets into them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def filter_list_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Build a list array from values and offsets, keeping only values where `mask` is true."""
    indices = np.flatnonzero(mask)
    return build_list_array(values[indices], np.searchsorted(indices, offsets))
