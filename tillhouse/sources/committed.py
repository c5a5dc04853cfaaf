"""Parquet outputs with atomic commits.

Plain Parquet has no transactions: an interrupted overwrite loses the old rows, and a retried
append duplicates the new ones. Each write therefore goes to a new numbered folder and is
committed only once Spark writes its `_SUCCESS` marker. Nothing is overwritten or deleted, so
concurrent readers are unaffected. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.sources.folders import find_paths, temporary_table

_SNAPSHOT = "whole"
_DELTA = "change"
_COMPACTED = "merged"


@dataclass(frozen=True)
class _Commit:
    number: int
    kind: str
    folder: str


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    commits = []
    for marker in find_paths(spark, path, "[0-9]*-*-*/_SUCCESS"):
        folder = marker.removesuffix("/_SUCCESS")
        commit_number, kind, _ = folder.rpartition("/")[2].split("-")
        commits.append(_Commit(int(commit_number), kind, folder))
    return commits


def _write_commit(
    df: DataFrame,
    path: str,
    commit_number: int,
    kind: str,
    partition_by: Sequence[str] = (),
) -> str:
    folder = f"{path}/{commit_number:012d}-{kind}-{uuid4().hex}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(folder)
    return folder


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as the next version of the table at `path` and return its folder."""
    return _write_commit(
        df, path, _next_commit_number(df.sparkSession, path), _SNAPSHOT, partition_by
    )


def _next_commit_number(spark: SparkSession, path: str) -> int:
    commits = _list_commits(spark, path)
    return commits[-1].number + 1 if commits else 0


def get_current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version at `path`, or None if there is none."""
    commits = _list_commits(spark, path)
    return commits[-1].folder if commits else None


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically replace the table at `path` with `df` and read it back."""
    folder = write_version(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at `path`."""
    folder = get_current_version_path(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(folder)


@dataclass(frozen=True)
class _BatchedTable:
    """Base class for tables with idempotent writes, keyed by increasing batch ids."""

    spark: SparkSession
    path: str
    schema: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id < self.next_batch()

    def next_batch(self) -> int:
        """Return the lowest id available for a new batch."""
        return _next_commit_number(self.spark, self.path)

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(commit.folder for commit in commits)
        )


@dataclass(frozen=True)
class AppendTable(_BatchedTable):
    """An append-only table with tiered compaction.

    Every `fan_in` batches are compacted into one folder, then every `fan_in` of those, and so on.
    Readers open few folders, and each row is rewritten only a logarithmic number of times.
    """

    fan_in: int = 16

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append `df` unless the batch is already committed, and return the stored batch."""
        if not self.has(batch_id):
            _write_commit(df, self.path, batch_id, _DELTA)
            span = 1
            while (batch_id + 1) % (span * self.fan_in) == 0:
                span *= self.fan_in
            if span > 1:
                compacted_df = self._read(
                    [
                        commit
                        for commit in self._live()
                        if commit.number > batch_id - span
                    ]
                )
                _write_commit(
                    compacted_df.hint("rebalance"),
                    self.path,
                    batch_id,
                    f"{_COMPACTED}{span}",
                )
        commits = _list_commits(self.spark, self.path)
        return self._read(
            [
                commit
                for commit in commits
                if (commit.number, commit.kind) == (batch_id, _DELTA)
            ]
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._live())

    def _live(self) -> list[_Commit]:
        """Return the commits not superseded by compaction.

        A compacted commit's name includes the number of batches it spans.
        """
        live_commits, min_covered_batch = [], inf
        for commit in reversed(_list_commits(self.spark, self.path)):
            if commit.number < min_covered_batch:
                live_commits.append(commit)
                span = (
                    1
                    if commit.kind == _DELTA
                    else int(commit.kind.removeprefix(_COMPACTED))
                )
                min_covered_batch = commit.number - span + 1
        return live_commits


@dataclass(frozen=True)
class UpsertTable(_BatchedTable):
    """A merge-on-read table in which each batch replaces all rows with matching keys.

    Each batch is written as a delta. After `max_changes` deltas a full snapshot is written to
    keep reads cheap.
    """

    key: Sequence[str]
    max_changes: int = 8

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df` by key, unless the batch is already committed."""
        if self.has(batch_id):
            return
        _write_commit(df, self.path, batch_id, _DELTA)
        if len(self._live_commits()) > self.max_changes:
            _write_commit(self.read().hint("rebalance"), self.path, batch_id, _SNAPSHOT)

    def merge(
        self,
        summary: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `combine` to a batch summary and the stored rows for its keys, then upsert."""
        if not self._live_commits():
            self.upsert(summary, batch_id)
        elif not self.has(batch_id):
            with temporary_table(summary) as batch_df:
                self.upsert(
                    combine(self.rows_for(batch_df).unionByName(batch_df)), batch_id
                )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `batch_df`, which is read more than once."""
        keys = batch_df.select(*self.key)
        existing_df = prefilter_by_keys(self.read(), keys)
        return existing_df.join(keys.distinct(), list(self.key), "left_semi")

    def read(self) -> DataFrame:
        """Read the current state of the table, applying deltas in commit order."""
        commits = self._live_commits()
        df = self._read(commits[:1])
        for commit in commits[1:]:
            delta_df = self._read([commit])
            df = delta_df.unionByName(df.join(delta_df, list(self.key), "left_anti"))
        return df

    def _live_commits(self) -> list[_Commit]:
        commits = _list_commits(self.spark, self.path)
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]
