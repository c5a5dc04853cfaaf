"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. Count the benchmark's words across the corpus to estimate how likely each item n-gram is to
   occur by chance. Rare n-grams become the item's seeds, as do rare word pairs with at most one
   word between them (skip-grams), which survive heavy editing.
2. Join items to document positions on those seeds. A single seed hit makes a candidate.
3. Align the passage around those positions with the item using Smith-Waterman.

Rarity is estimated from unigram counts rather than n-gram counts. An item that leaked into a third
of the corpus has only frequent n-grams, but must still be detected.

Text shared by many items, such as a reading passage, is a template. The shortest item containing
it represents the others, so a match is reported without pairing the document with every item.
Template-only items are seeded with their least shared n-grams, so no verbatim copy is missed.

Matching ignores case and punctuation. Texts that are null, empty or shorter than a seed match
nothing. Items with identical words are deduplicated to their lowest id. Each document row is
evaluated on its own full text, even if its id is null or duplicated. Either table may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.alignment import GAP, MATCH, align
from tillhouse.llm.batches import (
    Columns,
    build_list_array,
    map_text_batches,
    offsets_to_parent_indices,
    to_valid_utf8,
)
from tillhouse.llm.hash_filter import BloomFilter
from tillhouse.llm.words import hash_ngrams, plain_words, hash_strings
from tillhouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_and_broadcast_if_small,
)
from tillhouse.sources.folders import checkpointed, temporary_table

_MATCH_FIELDS = ("item_id", "score", "similarity", "start", "end")
# Matching words only raise the alignment score when they are this close together.
_PAIR_DISTANCES = (1, 2)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and match scoring.

    A seed is an n-gram of `seed_words` words that occurs by chance less than once in
    `2 ** rare_bits` positions and appears in fewer than `template_items` items. The rarer half of
    an item's own n-grams is always kept. A passage matches if it scores at least as high as a
    verbatim copy of `min_share` of the item. That length has a floor of `min_words` (or the whole
    item, if shorter) and is capped at `enough_words`, so excerpts of long items also match.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    template_items: int = 50

    def min_score(self, n_words: int) -> int:
        """Return the minimum alignment score needed to match an item of `n_words` words."""
        required_words = max(
            self.min_words, min(self.min_share * n_words, self.enough_words)
        )
        return math.ceil(MATCH * min(required_words, n_words))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best passage for each matching (`doc_id`, `item_id`) pair.

    `start` and `end` are code point offsets, `score` is the alignment score, and `similarity` is
    that score divided by the score of a verbatim copy.
    """
    return _find_matches(docs, benchmark, config).drop("row_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` matched and best match (or nulls)."""
    sort_key = F.struct(-F.col("similarity"), -F.col("score"), "item_id", "start")
    matches = (
        _find_matches(docs, benchmark, config)
        .groupBy("doc_id", "row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(F.struct(*_MATCH_FIELDS), sort_key).alias("closest"),
        )
    )
    matches = materialize_and_broadcast_if_small(
        matches.select(_match_join_key().alias("row"), "n_items", "closest")
    )
    return lookup_join(
        docs.select(_doc_join_key(docs).alias("row")), matches, ["row"], "left"
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark item."""
    matched_keys = (
        _find_matches(docs, benchmark, config)
        .select(_match_join_key().alias("row"))
        .distinct()
    )
    matched_keys = materialize_and_broadcast_if_small(matched_keys)
    return docs.join(
        matched_keys, _doc_join_key(docs) == matched_keys["row"], "left_anti"
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("row_key")


def _doc_join_key(docs: DataFrame) -> Column:
    """Build the join key for a document row. Using a struct makes the id comparison null-safe."""
    return F.struct(docs["doc_id"].cast("long").alias("doc_id"), _row_key(docs))


def _match_join_key() -> Column:
    return F.struct("doc_id", "row_key")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), _row_key(docs), to_valid_utf8().alias("text")
    )
    with (
        temporary_table(_prepare_items(benchmark, config)) as items,
        temporary_table(_count_words(texts, items)) as word_counts,
        temporary_table(_annotate_item_words(items, word_counts, config)) as item_words,
        temporary_table(_select_rare_seeds(item_words, items, config)) as seeds,
        temporary_table(_prefilter_documents(texts, seeds, config)) as candidate_docs,
    ):
        candidates = _find_candidates(candidate_docs, seeds, items)
        docs_to_align = lookup_join(
            candidate_docs.select("doc_id", "row_key", "text"), candidates, ["row_key"]
        )
        return checkpointed(_align_candidates(docs_to_align, config).distinct())


def _prepare_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return deduplicated items with their word hashes (`words`) and n-gram hashes (`grams`)."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, words.bounds, config.seed_words)
        return (
            batch["item_id"],
            build_list_array(hashes, words.bounds),
            build_list_array(*ngrams),
        )

    texts = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    )
    items = map_text_batches(
        texts, tokenize_batch, "item_id long, words array<long>, grams array<long>"
    )
    by_content = items.filter(F.size("grams") > 0).groupBy("words", "grams")
    return by_content.agg(
        F.min("item_id").alias("item_id"), F.xxhash64("words").alias("item")
    )


def _count_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences of each item `word`. The null `word` row holds the corpus total."""
    word_filter = BloomFilter.of(items.select(F.explode("words").alias("word")), "word")

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes = hash_strings(words.vocabulary)
        mask = word_filter.may_hold(hashes)
        counts = np.bincount(words.codes, minlength=len(hashes))
        return [*hashes[mask].tolist(), None], np.append(counts[mask], len(words.codes))

    partial_counts = map_text_batches(
        texts.select("text"), count_batch, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _annotate_item_words(
    items: DataFrame, word_counts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each item `word` with its surprisal in bits and the n-gram starting there (`seed`).

    `n_items` is the number of items containing that n-gram if it is template text, otherwise 0.
    """
    total_words = word_counts.agg(F.max("n")).first()[0] or 0
    words = items.select(
        "item", F.inline(F.arrays_zip("words", "grams", _array_positions("words")))
    )
    words = words.toDF("item", "word", "seed", "place")
    words = lookup_join(
        words, broadcast_if_small(word_counts, word_counts.count()), ["word"], "left"
    )
    item_ngrams = items.select(F.explode(F.array_distinct("grams")).alias("seed"))
    ngram_counts = item_ngrams.groupBy("seed").agg(F.count("*").alias("n_items"))
    template_ngrams = ngram_counts.filter(F.col("n_items") >= config.template_items)
    item_words = lookup_join(words, template_ngrams, ["seed"], "left").fillna(
        0, ["n", "n_items"]
    )
    surprisal = F.log2((total_words + 1) / (F.col("n") + 1))
    return item_words.withColumns(
        {"surprise": surprisal, "corpus_bits": F.lit(math.log2(total_words + 1))}
    )


def _select_rare_seeds(
    item_words: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each item's seeds, flagging as `incidental` those a template copy may also contain."""
    words = item_words.join(
        _select_template_representatives(item_words, items, config), "item", "left"
    )
    return (
        _select_rare_ngrams(words, config)
        .union(_select_rare_word_pairs(words, config))
        .distinct()
    )


def _select_rare_ngrams(words: DataFrame, config: MatchConfig) -> DataFrame:
    """Select the n-gram seeds for each item.

    "own" n-grams contain no template word or, failing that, are shared by the fewest items. "edge"
    n-grams partly overlap the template. "template" n-grams are kept only for its representative.
    """
    item_window = Window.partitionBy("item")
    end_offset = config.seed_words - 1
    ordered_window = item_window.orderBy("place")
    surprisal = F.sum("surprise").over(ordered_window.rowsBetween(0, end_offset))
    overlaps_template = (
        F.max("n_items").over(ordered_window.rowsBetween(-end_offset, end_offset)) > 0
    )
    role = (
        F.when(F.col("sharing") == F.min("sharing").over(item_window), "own")
        .when(F.col("n_items") == 0, "edge")
        .when(F.col("represents"), "template")
    )
    rank = F.percent_rank().over(
        Window.partitionBy("item", "role").orderBy(F.desc("bits"))
    )
    is_edge = F.col("role") == "edge"
    return (
        words.withColumns(
            {"bits": surprisal, "sharing": F.struct("n_items", overlaps_template)}
        )
        .filter(F.col("seed").isNotNull())
        .withColumn("role", role)
        .filter(F.col("role").isNotNull())
        .withColumn("rank", rank)
        .filter((F.col("bits") >= config.rare_bits) | (F.col("rank") <= 0.5) | is_edge)
        .select("item", "seed", is_edge.alias("incidental"))
    )


def _select_rare_word_pairs(words: DataFrame, config: MatchConfig) -> DataFrame:
    """Select nearby word pairs that are rare or, in a small corpus, expected at most once.

    The pair hash excludes the distance, so it still matches after a word is inserted or deleted.
    """
    item_window = Window.partitionBy("item")
    ordered_window = item_window.orderBy("place")
    in_template = (
        F.max("n_items").over(ordered_window.rowsBetween(1 - config.seed_words, 0)) > 0
    )

    def build_pair(distance: int) -> Column:
        next_word, next_surprisal, next_shared = (
            F.lead(name, distance).over(ordered_window)
            for name in ("word", "surprise", "shared")
        )
        return F.struct(
            F.shiftleft("word", 1).bitwiseXOR(next_word).alias("seed"),
            (F.col("surprise") + next_surprisal).alias("bits"),
            (F.col("shared") & next_shared).alias("shared"),
        )

    pairs = F.array(*map(build_pair, _PAIR_DISTANCES))
    has_template = F.max("n_items").over(item_window) > 0
    return (
        words.withColumn("shared", in_template)
        .withColumns({"pairs": pairs, "has_template": has_template})
        .select("item", "represents", "has_template", "corpus_bits", F.inline("pairs"))
        .filter(F.col("bits") >= F.least("corpus_bits", F.lit(config.rare_bits)))
        .filter(~F.col("shared") | F.col("represents"))
        .select(
            "item",
            "seed",
            (F.col("has_template") & ~F.col("shared")).alias("incidental"),
        )
    )


def _select_template_representatives(
    item_words: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the shortest `item` for each template that is long enough to count as a match."""
    ordered_seeds = F.sort_array(F.collect_list(F.struct("place", "seed")))["seed"]
    covered_positions = F.collect_list(
        F.sequence("place", F.col("place") + config.seed_words - 1)
    )
    templates = (
        item_words.filter(F.col("n_items") > 0)
        .groupBy("item")
        .agg(
            F.xxhash64(ordered_seeds).alias("template"),
            F.flatten(covered_positions).alias("covered"),
        )
        .filter(F.size(F.array_distinct("covered")) >= config.min_words)
    )
    shortest = F.min_by("item", F.struct(F.size("words"), "item_id", "item"))
    representatives = (
        templates.join(items, "item").groupBy("template").agg(shortest.alias("item"))
    )
    return representatives.select("item", F.lit(True).alias("represents"))


def _array_positions(array_col: str) -> Column:
    return F.sequence(F.lit(1), F.size(array_col))


def _prefilter_documents(
    texts: DataFrame, seeds: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return documents with Bloom filter hits (`seeds`) and their word positions (`places`)."""
    seed_filter = BloomFilter.of(seeds, "seed")

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes = words.hashes()
        parent_indices = offsets_to_parent_indices(words.bounds)
        hit_hashes, starts = [], []
        for seed_hashes, end_offset in _iter_seed_hashes(hashes, config):
            hits = np.flatnonzero(seed_filter.may_hold(seed_hashes))
            hits = hits[parent_indices[hits] == parent_indices[hits + end_offset]]
            hit_hashes.append(seed_hashes[hits])
            starts.append(hits)
        order = np.argsort(np.concatenate(starts))
        hit_hashes = np.concatenate(hit_hashes)[order]
        starts = np.concatenate(starts)[order]
        offsets = np.searchsorted(starts, words.bounds)
        rows = parent_indices[starts]
        list_arrays = build_list_array(hit_hashes, offsets), build_list_array(
            starts - words.bounds[rows], offsets
        )
        return [
            column.take(np.unique(rows)) for column in (*batch.columns, *list_arrays)
        ]

    schema = (
        "doc_id long, row_key long, text string, seeds array<long>, places array<long>"
    )
    return map_text_batches(texts, scan_batch, schema)


def _iter_seed_hashes(
    hashes: np.ndarray, config: MatchConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """For each seed type, yield its hash at every position and the offset of its last word."""
    ngrams, _ = hash_ngrams(hashes, np.array([0, len(hashes)]), config.seed_words)
    yield ngrams, config.seed_words - 1
    for distance in _PAIR_DISTANCES:
        yield (hashes[:-distance] << 1) ^ hashes[distance:], distance


def _find_candidates(
    candidate_docs: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Collect each document's candidate items, with the positions of their seed hits."""
    hits = candidate_docs.select("row_key", F.inline(F.arrays_zip("seeds", "places")))
    hits = hits.toDF("row_key", "seed", "place")
    pairs = (
        lookup_join(hits, broadcast_if_small(seeds, seeds.count()), ["seed"])
        .groupBy("row_key", "item")
        .agg(
            F.sort_array(F.collect_set("place")).alias("places"),
            F.bool_and("incidental").alias("incidental"),
        )
    )
    candidate = F.struct("incidental", "item_id", "words", "places")
    by_document = lookup_join(pairs, items, ["item"]).groupBy("row_key")
    return by_document.agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))


def _align_candidates(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Align each document with its candidates and keep those that reach the minimum score.

    Incidental candidates are processed last, and skipped if they overlap a non-incidental match.
    """

    def align_batch(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes, spans = words.hashes(), words.spans()
        rows, matches = [], []
        for row, candidates in enumerate(batch["candidates"]):
            doc_slice = slice(*words.bounds[row : row + 2])
            reported = np.zeros(doc_slice.stop - doc_slice.start, bool)
            for candidate in candidates:
                item_hashes, positions = (
                    candidate[name].values.to_numpy() for name in ("words", "places")
                )
                score, start, end = _find_best_passage(
                    item_hashes, hashes[doc_slice], positions
                )
                is_incidental = candidate["incidental"].as_py()
                if is_incidental and reported[start:end].any():
                    continue
                if score >= config.min_score(len(item_hashes)):
                    reported[start:end] |= not is_incidental
                    char_span = spans[doc_slice][start, 0], spans[doc_slice][end - 1, 1]
                    similarity = score / (MATCH * len(item_hashes))
                    rows.append(row)
                    matches.append(
                        (candidate["item_id"].as_py(), score, similarity, *char_span)
                    )
        doc_keys = batch.select(["doc_id", "row_key"]).take(pa.array(rows, pa.int32()))
        match_columns = (
            [match[i] for match in matches] for i in range(len(_MATCH_FIELDS))
        )
        return *doc_keys.columns, *match_columns

    match_schema = "item_id long, score long, similarity double, start long, end long"
    return map_text_batches(
        docs, align_batch, f"doc_id long, row_key long, {match_schema}"
    )


def _find_best_passage(
    item_hashes: np.ndarray, doc_hashes: np.ndarray, positions: np.ndarray
) -> tuple[int, int, int]:
    """Return the score, start and end of the best alignment around the seed positions.

    Each search window extends as far as an alignment can before gap penalties cancel its score.
    """
    radius = len(item_hashes) * (1 + MATCH // -GAP)
    best = (0, 0, 0)
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        window_start = max(cluster[0] - radius, 0)
        score, start, end = align(
            item_hashes, doc_hashes[window_start : cluster[-1] + radius]
        )
        if score > best[0]:
            best = (score, window_start + start, window_start + end)
    return best
