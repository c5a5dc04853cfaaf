"""An exact self-join of documents by the Jaccard similarity of their word shingles.

A link is a pair that meets the similarity threshold. Links are found with signature trees, and
Spark partitions the documents across those trees without losing any:

1. Prune documents that provably have too many shingles found in no other document.
2. Deduplicate documents with identical shingle sets, keeping the lowest id.
3. Apply prefix filtering: two linked sets must share one of their rarest shingles, so each set is
   assigned to a block for each of those. The block key is the lowest id containing the shingle,
   so near duplicates are compared in one or two blocks rather than once per shingle.
4. Split large blocks into shards. Each shard is joined to itself and to the block's most typical
   set, the anchor. Sets connected to the anchor are already in one component, so only the
   unanchored sets (`strays`) are joined to the other shards.

Cost is linear in the size of a duplicate group, and task size is bounded. Cost is quadratic only
in the unanchored sets of one block: texts whose similarity falls just below the threshold.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
yields one shingle of all its words. A null or blank text has no shingles and no links. Shingles
are compared by 64-bit hash. Rows with a null id are dropped. Rows that share an id are
deduplicated, keeping the one whose text sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    arrow_schema,
    get_list_buffers,
    build_list_array,
    filter_list_values,
    map_text_batches,
    lengths_to_offsets,
    to_valid_utf8,
)
from tillhouse.llm.signature_tree import find_similar_sets
from tillhouse.llm.tables import SHUFFLE_CLEANUP_CONF, deduplicate_by_id
from tillhouse.llm.words import hash_ngrams, spaced_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    filter_by_ids,
    lookup_join,
    materialize_and_broadcast_if_small,
)
from tillhouse.session import temporary_settings
from tillhouse.sources.folders import checkpointed, temporary_table

# Added to each set's shingle count when sizing shards, to bound the number of sets per shard.
_PER_SET_OVERHEAD = 500
# Fraction of the hash space that step 1 samples on top of `1 - min_similarity`.
_SAMPLE_MARGIN = 0.17
# Step 1 drops this many low bits to reduce shuffle size. Collisions only weaken the pruning.
_SAMPLE_SHIFT = 14
_LINKS_SCHEMA = "a long, b long, n_common long, n_either long"


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle size, similarity threshold and approximate shingle limit per signature tree."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    shard_shingles: int = 600_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 1]"
            )

    @property
    def threshold(self) -> Fraction:
        """`min_similarity` as a fraction, so borderline pairs are compared exactly."""
        return Fraction(self.min_similarity).limit_denominator(1_000_000)

    def may_link(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of this size can meet the threshold with the given overlap."""
        return overlap * self.threshold.denominator >= size * self.threshold.numerator


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, excluding pairs of identical shingle sets.

    `members` has `doc_id`, `n_shingles` and the `representative` of its set. `links` has two
    representatives `a` < `b`, their intersection size `n_common` and their union size `n_either`.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other similar or identical documents.

        Counts are derived from group sizes, so exact duplicate pairs are never materialized.
        """
        key_cols = ["representative"]
        group_sizes = self.members.groupBy(*key_cols).agg(F.count("*").alias("size"))
        edges = (
            self.links.select("a", "b")
            .union(self.links.select("b", "a"))
            .toDF("own", *key_cols)
        )
        linked_sizes = lookup_join(edges, group_sizes, key_cols).select("own", "size")
        totals = (
            group_sizes.union(linked_sizes)
            .groupBy(*key_cols)
            .agg((F.sum("size") - 1).alias("n_links"))
        )
        return lookup_join(self.members, totals, key_cols).select(
            *self.members.columns, "n_links"
        )


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Find all links between distinct sets. Texts with many near duplicates produce many links."""
    with _similarity_join(_deduplicate_by_doc_id(docs), config, every_link=True) as (
        members,
        links,
    ):
        return SimilarPairs(checkpointed(members), checkpointed(links.distinct()))


def find_duplicate_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (lowest id in the connected component)."""
    return _compute_groups(_deduplicate_by_doc_id(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep only the document with the lowest id in each near-duplicate group."""
    docs = _deduplicate_by_doc_id(docs)
    duplicates = _compute_groups(docs, config).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return filter_by_ids(docs, docs["doc_id"], duplicates.select("doc_id"), "left_anti")


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = spaced_words(texts)
    word_counts = np.diff(words.bounds)
    pad_lengths = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    shingles, offsets = hash_ngrams(
        padded, lengths_to_offsets(word_counts + pad_lengths), n
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return deduplicate_by_id(rows, "doc_id").select("row.*")


def _compute_groups(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    with _similarity_join(docs, config, every_link=False) as (members, links):
        components = connected_components(links).toDF("representative", "component")
        groups = lookup_join(members, components, ["representative"], "left")
        component_id = F.coalesce("component", "representative").alias("component_id")
        return checkpointed(groups.select("doc_id", "n_shingles", component_id))


@contextmanager
def _similarity_join(
    docs: DataFrame, config: JaccardConfig, every_link: bool
) -> Iterator[SimilarPairs]:
    """Yield the join result, which is only valid inside the `with` block.

    It contains all links if `every_link` is set, otherwise enough to connect each group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    with (
        temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF),
        temporary_table(_prefilter_documents(texts, config)) as prefiltered,
        temporary_table(
            _build_fingerprinted_sets(texts, prefiltered.filter("may_link"), config)
        ) as sets,
        temporary_table(_assign_representatives(sets)) as assignments,
        temporary_table(_deduplicate_sets(sets, assignments)) as distinct_sets,
        temporary_table(_assign_blocks(distinct_sets, config)) as blocks,
        temporary_table(
            _join_within_shards(blocks, distinct_sets, config, every_link)
        ) as shard_results,
    ):
        singletons = prefiltered.filter(~F.col("may_link"))
        members = assignments.union(singletons.select("doc_id", "n_shingles", "doc_id"))
        links = shard_results.select(F.inline("links"))
        unanchored = shard_results.select("block", F.explode("strays").alias("doc_id"))
        if not unanchored.isEmpty():
            cross_shard_results = _join_across_shards(
                blocks, unanchored, distinct_sets, config, every_link
            )
            links = links.union(cross_shard_results.select(F.inline("links")))
        yield SimilarPairs(members, links)


def _prefilter_documents(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return each document's `n_shingles` and a `may_link` flag, false if it can be pruned.

    Shingles in a fixed hash range are sampled (`witnesses`) and counted across all documents. A
    shingle that occurs in only one document cannot contribute to any overlap.
    """
    hash_space_size = 1 << (64 - _SAMPLE_SHIFT)
    cutoff = int((1 - config.min_similarity + _SAMPLE_MARGIN) * hash_space_size)

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
        truncated = (shingles >> _SAMPLE_SHIFT) & (hash_space_size - 1)
        return (
            batch["doc_id"],
            np.diff(offsets),
            filter_list_values(truncated, offsets, truncated < cutoff),
        )

    samples = map_text_batches(
        texts, sample_shingles, "doc_id long, n_shingles long, witnesses array<long>"
    )
    # Append a null sentinel, grouped per document, so that every document stays in the output.
    sampled_shingle = F.explode(
        F.array_append("witnesses", F.lit(None).cast("long"))
    ).alias("witness")
    sentinel_key = F.when(F.col("witness").isNull(), F.col("doc_id"))
    doc_aggs = (F.min(name).alias(name) for name in ("doc_id", "n_shingles"))
    unshared = (
        samples.select("doc_id", "n_shingles", sampled_shingle)
        .groupBy("witness", sentinel_key)
        .agg(*doc_aggs, F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") == 1)
    )
    size = F.col("n_shingles")
    may_link = (size > 0) & config.may_link(size - F.count("witness"), size)
    return unshared.groupBy("doc_id", "n_shingles").agg(may_link.alias("may_link"))


def _build_fingerprinted_sets(
    texts: DataFrame, candidates: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Compute each candidate document's `shingles` and their 128-bit `fingerprint`."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        return (
            batch["doc_id"],
            np.diff(offsets),
            fingerprints,
            build_list_array(shingles, offsets),
        )

    candidate_texts = filter_by_ids(
        texts, texts["doc_id"], candidates.select("doc_id"), "left_semi"
    )
    schema = "doc_id long, n_shingles long, fingerprint binary, shingles array<long>"
    return map_text_batches(candidate_texts, fingerprint_batch, schema)


def _assign_representatives(sets: DataFrame) -> DataFrame:
    representatives = sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    return lookup_join(sets, representatives, ["fingerprint"]).select(
        "doc_id", "n_shingles", "representative"
    )


def _deduplicate_sets(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    duplicate_ids = assignments.filter(
        F.col("doc_id") != F.col("representative")
    ).select("doc_id")
    return filter_by_ids(sets, sets["doc_id"], duplicate_ids, "left_anti").drop(
        "fingerprint"
    )


def _assign_blocks(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign sets to blocks by prefix filtering, with a `typical` score for anchor selection.

    Shingles are ordered by document frequency, then by block. The intersection of two sets lies at
    or after their first shared shingle, so a set is assigned to a block only if enough of its
    shingles remain from that position to meet the threshold.
    """
    postings = sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_sets"), F.min("doc_id").alias("block")
    )
    shared = lookup_join(
        postings, shingle_stats.filter(F.col("n_sets") > 1), ["shingle"]
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n_sets"), F.desc("block")
    )
    suffix_counts = shared.groupBy("doc_id", "n_shingles", "n_sets", "block").agg(
        F.sum(F.count("*")).over(suffix_window).alias("remaining")
    )
    prefix = suffix_counts.filter(
        config.may_link(F.col("remaining"), F.col("n_shingles"))
    )
    anchor_score = F.max("remaining") / F.col("n_shingles")
    return prefix.groupBy("doc_id", "n_shingles", "block").agg(
        anchor_score.alias("typical")
    )


def _n_shards(config: JaccardConfig, condition: Column) -> Column:
    weight = F.when(condition, F.col("n_shingles") + _PER_SET_OVERHEAD).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / config.shard_shingles), F.count_if(condition))


def _shard_id(n_shards_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_shards_col)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _join_within_shards(
    blocks: DataFrame, sets: DataFrame, config: JaccardConfig, every_link: bool
) -> DataFrame:
    """Find the `links` within each shard, plus unanchored sets (`strays`) in multi-shard blocks."""
    block_stats = blocks.groupBy("block").agg(
        F.count("*").alias("n_sets"),
        _n_shards(config, F.lit(True)).alias("n_shards"),
        F.max_by("doc_id", F.struct("typical", "n_shingles", "doc_id")).alias("anchor"),
    )
    is_anchor = F.col("doc_id") == F.col("anchor")
    anchor_shards = F.when(is_anchor, _index_sequence(F.col("n_shards")))
    shard = F.explode(anchor_shards.otherwise(F.array(_shard_id("n_shards"))))
    members = lookup_join(blocks, block_stats.filter(F.col("n_sets") > 1), ["block"])
    tiles = members.withColumn("shard", shard).withColumns(
        {
            "low": F.col("shard"),
            "high": F.col("shard"),
            "anchored": is_anchor,
            "list_strays": F.col("n_shards") > 1,
        }
    )
    return _join_tiles(tiles, sets, config, every_link)


def _join_across_shards(
    blocks: DataFrame,
    unanchored: DataFrame,
    sets: DataFrame,
    config: JaccardConfig,
    every_link: bool,
) -> DataFrame:
    """Shard the unanchored sets separately and join them to every shard in their block."""
    flags = unanchored.distinct().withColumn("anchored", F.lit(False))
    flagged = blocks.join(flags, ["block", "doc_id"], "left").fillna(True, ["anchored"])
    anchored = F.col("anchored")
    n_unanchored = F.col("n_stray")
    n_anchored = F.col("n_anchored")
    shard_counts = flagged.groupBy("block").agg(
        _n_shards(config, ~anchored).alias("n_stray"),
        _n_shards(config, anchored).alias("n_anchored"),
    )
    shard = F.when(anchored, n_unanchored + _shard_id("n_anchored")).otherwise(
        _shard_id("n_stray")
    )
    other_shards = _index_sequence(
        F.when(anchored, n_unanchored).otherwise(n_unanchored + n_anchored)
    )
    members = lookup_join(
        flagged, shard_counts.filter(n_unanchored > 0), ["block"]
    ).withColumn("shard", shard)
    tiles = members.withColumn("other", F.explode(other_shards)).withColumns(
        {
            "low": F.least("shard", "other"),
            "high": F.greatest("shard", "other"),
            "list_strays": F.lit(False),
        }
    )
    return _join_tiles(tiles, sets, config, every_link)


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, config: JaccardConfig, every_link: bool
) -> DataFrame:
    """Run a signature tree join per tile: a block's `low` and `high` shards, possibly the same."""
    schema_ddl = f"block long, links array<struct<{_LINKS_SCHEMA}>>, strays array<long>"
    schema = arrow_schema(schema_ddl)
    threshold = config.threshold

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        block, low, high, emit_unanchored = (tile[name][0].as_py() for name in key_cols)
        ids = tile["doc_id"].to_numpy()
        anchored = tile["anchored"].to_numpy()
        group_ids = np.where(anchored, len(ids), np.arange(len(ids)))
        pairs = find_similar_sets(
            *get_list_buffers(tile["shingles"].combine_chunks()),
            threshold,
            on_left=None if low == high else tile["shard"].to_numpy() == low,
            group_of=None if every_link else group_ids,
        )
        links = [
            (*sorted((ids[a], ids[b])), n_common, n_union)
            for a, b, n_common, n_union in pairs
        ]
        unanchored = emit_unanchored & (
            every_link | (group_ids != group_ids[anchored.argmax()])
        )
        return pa.table([[block], [links], [ids[unanchored]]], schema=schema)

    key_cols = ["block", "low", "high", "list_strays"]
    assignments = materialize_and_broadcast_if_small(
        tiles.select(*key_cols, "shard", "doc_id", "anchored")
    )
    tile_sets = sets.select("doc_id", "shingles").join(assignments, "doc_id")
    return tile_sets.groupBy(*key_cols).applyInArrow(join_tile, schema_ddl)
