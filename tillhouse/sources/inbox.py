"""List received files and read their raw bytes, regardless of file name.

Spark's file sources treat paths as globs, ignore names that start with `_` or `.`, skip empty
files, and decompress or strip some files but not others. An upload must account for every file,
so this module uses Arrow's file systems, which do none of that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillhouse.sources.folders import to_absolute_uri, make_folder

# Job markers, checksums, and the temporary names that common tools use for in-progress writes.
_IGNORED_PATH_PATTERN = re.compile(
    r"/_SUCCESS$|/_temporary/|\.(crc|tmp|part|_COPYING_)$|/\.[^/]*(?<!\.csv)$"
)
_LINE_SEARCH_BYTES = 1 << 16
_BYTES_PER_BATCH = 4 << 20


class ReceivedFile(NamedTuple):
    """A file's URI and its size in bytes."""

    file: str
    size: int


def list_files(spark: SparkSession, path: str) -> list[ReceivedFile]:
    """List the file at a literal path, or all completed files under it, in arrival order."""
    uri = to_absolute_uri(spark, path).rstrip("/")
    file_system, root = fs.FileSystem.from_uri(_to_arrow_uri(uri))
    if (root_info := file_system.get_file_info(root)).is_file:
        return [ReceivedFile(uri, root_info.size)]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    path_sizes = (
        (entry.path.removeprefix(root), entry.size)
        for entry in entries
        if entry.is_file
    )
    files = (
        ReceivedFile(uri + rel_path, size)
        for rel_path, size in path_sizes
        if not _IGNORED_PATH_PATTERN.search(rel_path)
    )
    return sorted(
        files, key=lambda f: f"{f.file.rpartition('/')[2].lstrip('_.')} ({f.file})"
    )


def upload_name(file_col: str) -> Column:
    """Build the upload name from a file's base name and URI. It defines the arrival order."""
    base_name = F.regexp_replace(F.substring_index(file_col, "/", -1), r"^[_.]+", "")
    return F.format_string("%s (%s)", base_name, file_col)


def batch_files_by_size(
    files: Sequence[ReceivedFile], max_bytes: int
) -> list[list[ReceivedFile]]:
    """Group consecutive files into batches of about `max_bytes`.

    The last file in a batch may push it over the limit.
    """
    batches: dict[int, list[ReceivedFile]] = {}
    for file, preceding_bytes in zip(
        files, accumulate((f.size for f in files), initial=0)
    ):
        batches.setdefault(preceding_bytes // max_bytes, []).append(file)
    return list(batches.values())


def with_text(byte_ranges: DataFrame) -> DataFrame:
    """Add a `text` column with the lines of each `file` that begin in bytes [`start`, `end`).

    The bytes are not validated, so the text may be invalid UTF-8.
    """
    search_bytes = _LINE_SEARCH_BYTES
    batch_bytes = _BYTES_PER_BATCH

    def find_line_start(file: pa.NativeFile, offset: int) -> int:
        while 0 < offset < file.size():
            newline_index = file.read_at(search_bytes, offset - 1).find(b"\n")
            if newline_index >= 0:
                return offset + newline_index
            offset += search_bytes
        return min(offset, file.size())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for batch in batches:
            texts, buffered_bytes = [], 0
            for n_read, row in enumerate(
                batch.select(["file", "start", "end"]).to_pylist(), 1
            ):
                folder, _, name = row["file"].replace("s3a:", "s3:", 1).rpartition("/")
                file_system, path = resolve_uri(quote(f"{folder}/", safe=":/@"))
                with file_system.open_input_file(f"{path}/{name}") as file:
                    start, end = (
                        find_line_start(file, row[bound]) for bound in ("start", "end")
                    )
                    texts.append(file.read_at(end - start, start))
                buffered_bytes += end - start
                if buffered_bytes >= batch_bytes or n_read == len(batch):
                    batch_slice = batch[n_read - len(texts) : n_read]
                    yield batch_slice.append_column(
                        "text", pa.array(texts, pa.binary())
                    )
                    texts, buffered_bytes = [], 0

    schema = StructType([*byte_ranges.schema, StructField("text", BinaryType())])
    return byte_ranges.mapInArrow(read_partition, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary `content` to `name`, a path relative to `folder`, on the executors.

    Each file is renamed into place only once complete, and a retried task rewrites the same file.
    """
    make_folder(files.sparkSession, folder)
    target_uri = _to_arrow_uri(to_absolute_uri(files.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                path = f"{root}/{name}"
                if "/" in name:
                    file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(f"{path}.tmp") as file:
                    file.write(content.as_buffer())
                file_system.move(f"{path}.tmp", path)
            yield batch.select(["name"])

    written_files = files.select("name", "content").mapInArrow(
        write_partition, "name string"
    )
    written_files.write.format("noop").mode("append").save()


def _to_arrow_uri(uri: str) -> str:
    return quote(uri, safe=":/@").replace("s3a:", "s3:", 1)
