"""Exact top-k inner product search using tiled matrix multiplication.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each task
scores one block against one shard. It multiplies one tile at a time and keeps only the scores above
a query's current k-th best. The per-shard lists are then merged by tree aggregation, so no step
holds more than a few lists per query. Each pass searches a few blocks, which bounds the shuffle
files to a fixed multiple of the candidate data. Nothing is broadcast or collected.

Each component x is quantised to `floor(scale * x)`, so scores are exact integers independent of
summation order. Ties go to the lower id. A row is dropped if its id or vector is null, if a
component is null or not finite, or if its squared norm overflows a long. Shorter vectors are
zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    arrow_schema,
    fixed_size_slices,
    get_list_buffers,
    build_list_array,
    lengths_to_offsets,
)
from tillhouse.llm.tables import SHUFFLE_CLEANUP_CONF, deduplicate_by_id
from tillhouse.session import temporary_settings
from tillhouse.sources.folders import checkpointed, temporary_table

_TOP_K_SCHEMA = "query_id long, best array<struct<loss long, vec_id long>>"
_NO_SCORE = np.iinfo(np.int64).min
# Dtypes from fastest to slowest, each with the limit below which its integer arithmetic is exact.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: math.inf}
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning and tiling settings. They do not affect the result."""

    values_per_side: int = 1 << 21
    tile_queries: int = 256
    tile_candidates: int = 4096
    merge_fan_in: int = 32
    blocks_per_pass: int = 4


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    skip_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The result is empty if either has no valid rows.
    """
    if k < 1 or tiling.merge_fan_in < 2:
        raise ValueError("k must be at least 1, and the fan-in of the merge at least 2")
    with (
        temporary_settings(candidates.sparkSession, SHUFFLE_CLEANUP_CONF),
        temporary_table(_quantise(queries, scale)) as query_vectors,
        temporary_table(_quantise(candidates, scale)) as candidate_vectors,
    ):
        query_vectors, candidate_vectors = deduplicate_by_id(
            query_vectors, "vec_id"
        ), deduplicate_by_id(candidate_vectors, "vec_id")
        (n_queries, query_dim), (n_candidates, dim) = _shape(query_vectors), _shape(
            candidate_vectors
        )
        dim = min(dim, query_dim)
        rows_per_side = max(tiling.values_per_side // max(dim, k), 1)
        n_blocks = max(math.ceil(n_queries / rows_per_side), 1)
        n_cores = candidates.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(n_candidates / rows_per_side), math.ceil(n_cores / n_blocks)
        )

        schema = arrow_schema(_TOP_K_SCHEMA)

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not block.num_rows or not shard.num_rows:
                return schema.empty_table()
            return pa.table(
                _search_shard(block, shard, dim, k, skip_own_id, tiling), schema=schema
            )

        query_vectors = query_vectors.withColumn("block", _partition_id(n_blocks))
        candidate_vectors = candidate_vectors.withColumn(
            "shard", _partition_id(n_shards)
        )
        pass_results = []
        for block_slice in fixed_size_slices(n_blocks, tiling.blocks_per_pass):
            block_ids = range(n_blocks)[block_slice]
            blocks = _replicate_to_partitions(
                query_vectors.filter(F.col("block").isin(*block_ids)),
                "shard",
                range(n_shards),
            )
            cogrouped = blocks.cogroup(
                _replicate_to_partitions(candidate_vectors, "block", block_ids)
            )
            partial_top_k = cogrouped.applyInArrow(search, _TOP_K_SCHEMA)
            pass_results.append(
                checkpointed(
                    _merge_top_k(partial_top_k, n_shards, k, tiling.merge_fan_in)
                )
            )
    top_k = reduce(lambda acc, df: acc.union(df), pass_results)
    ranked = top_k.select("query_id", F.posexplode("best").alias("place", "match"))
    rank = F.col("place") + 1
    score = -F.col("match.loss")
    return ranked.select(
        "query_id", rank.alias("rank"), "match.vec_id", score.alias("score")
    )


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Flooring increases a magnitude by at most 1. Null, NaN and infinity all fail the filter.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_vectors = vectors.filter(squared_norm < _MAX_SQUARED_NORM)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _shape(vectors: DataFrame) -> tuple[int, int]:
    n_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 0


def _partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _replicate_to_partitions(
    vectors: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each vector to the given partitions of the other side; group by block and shard."""
    partition_id = F.explode(
        F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1]))
    )
    return vectors.withColumn(partition_col, partition_id).groupBy("block", "shard")


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    dim: int,
    k: int,
    skip_own_id: bool,
    tiling: TilingConfig,
) -> list[pa.Array]:
    """Return each query's top-k candidates in the shard, with the negated score as `loss`."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_matrix(block, dim), _to_matrix(shard, dim)
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in (queries, candidates)
    )
    exact_dtype = next(
        dtype for dtype, limit in _EXACT_INTEGER_LIMITS.items() if score_bound < limit
    )
    queries, candidates = queries.astype(exact_dtype), candidates.astype(exact_dtype)
    positions = np.searchsorted(candidate_ids, query_ids) % len(candidate_ids)
    excluded_indices = np.where(
        (candidate_ids[positions] == query_ids) & skip_own_id, positions, -1
    )

    results = [
        _tiled_top_k(queries[tile], candidates, excluded_indices[tile], k, tiling)
        + (tile.start, 0, 0)
        for tile in fixed_size_slices(len(queries), tiling.tile_queries)
    ]
    query_indices, losses, candidate_indices = np.concatenate(results).T
    matches = pa.StructArray.from_arrays(
        [losses, candidate_ids[candidate_indices]], ["loss", "vec_id"]
    )
    lengths = np.bincount(query_indices, minlength=len(queries))
    return [pa.array(query_ids), build_list_array(matches, lengths_to_offsets(lengths))]


def _tiled_top_k(
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded_indices: np.ndarray,
    k: int,
    tiling: TilingConfig,
) -> np.ndarray:
    """Return each query's top k non-excluded candidates as sorted (query, loss, candidate) rows."""
    top_k = np.empty((0, 3), np.int64)
    # Later candidates lose ties, so they must score strictly above a query's k-th best.
    thresholds = np.full(len(queries), _NO_SCORE, queries.dtype)
    for tile in fixed_size_slices(len(candidates), tiling.tile_candidates):
        scores = queries @ candidates[tile].T
        masked_rows = np.flatnonzero(
            (excluded_indices >= tile.start) & (excluded_indices < tile.stop)
        )
        scores[masked_rows, excluded_indices[masked_rows] - tile.start] = _NO_SCORE
        rows, columns = _find_top_k_candidates(scores, thresholds, k)
        losses = -scores[rows, columns].astype(np.int64)
        top_k = np.concatenate(
            [top_k, np.column_stack([rows, losses, columns + tile.start])]
        )
        top_k = top_k[np.lexsort(top_k.T[::-1])]
        ranks = np.arange(1, len(top_k) + 1) - np.searchsorted(top_k[:, 0], top_k[:, 0])
        query_indices, kth_loss, _ = top_k[ranks == k].T
        thresholds[query_indices] = -kth_loss
        top_k = top_k[ranks <= k]
    return top_k


def _to_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    """Stack the vectors, zero-padded or truncated to `dim`, beyond which the other side is zero."""
    values, offsets = get_list_buffers(
        pc.list_slice(vectors["vector"].combine_chunks(), 0, dim)
    )
    matrix = np.zeros((vectors.num_rows, dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _find_top_k_candidates(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of potential top-k scores, at most 2k per row on average."""
    mask = scores > thresholds[:, None]
    if np.count_nonzero(mask) > 2 * k * len(scores):
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        mask &= scores >= kth_score
        rows_over_limit = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k)
        is_tied = scores[rows_over_limit] == kth_score[rows_over_limit]
        mask[rows_over_limit] &= ~is_tied | (is_tied.cumsum(axis=1) <= k)
    return np.divmod(np.flatnonzero(mask), scores.shape[1])


def _merge_top_k(
    partial_top_k: DataFrame, n_lists: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's `n_lists` partial lists into one sorted list, about `fan_in` at a time."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    while n_lists > fan_in:
        n_lists = math.ceil(n_lists / fan_in)
        partial_top_k = partial_top_k.groupBy("query_id", _merge_group_id(n_lists)).agg(
            top_k
        )
    return partial_top_k.groupBy("query_id").agg(top_k)


def _merge_group_id(n_groups: int) -> Column:
    return F.pmod(F.xxhash64("best"), F.lit(n_groups)).alias("branch")
