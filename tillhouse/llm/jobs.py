"""Jobs that run on a corpus directory with one `<table>.parquet` per entry in `tables.SCHEMAS`."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.identifiers import PATTERN_KINDS
from tillhouse.llm.jaccard_join import JaccardConfig, find_duplicate_groups
from tillhouse.llm.language_id import fit_language_model, identify_language
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.sanitising import sanitise
from tillhouse.llm.tables import read_table
from tillhouse.llm.token_shards import Shard, write_token_shards
from tillhouse.llm.tokenizing import read_tokenizer
from tillhouse.llm.top_k import top_k_search
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.folders import new_temp_folder_uri

NEAR_DUPLICATE_CONFIG = JaccardConfig(shingle_words=3, min_similarity=0.9)
TRAINING_MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best matching passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all embeddings for each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return a per-document summary of the output."""
    return export_and_read_tokens(read_table(spark, data_dir, "documents"), output_dir)


def export_and_read_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards to a new directory (in shared storage by default) and read them back.

    Return each document's `start` offset in the token stream, its `n_tokens`, and the CRC-32 of
    its token ids encoded as little-endian 32-bit integers.
    """

    def compute_checksums(shard: Shard) -> Columns:
        token_ids = shard.matrix.tokens().astype("<u4")
        checksums = [
            zlib.crc32(token_ids[start:end])
            for start, end in pairwise(shard.bounds.tolist())
        ]
        return (
            shard.doc_ids,
            shard.start + shard.bounds[:-1],
            np.diff(shard.bounds),
            checksums,
        )

    shard_dir = output_dir or new_temp_folder_uri(docs.sparkSession, "tokens")
    store = write_token_shards(docs, shard_dir, read_tokenizer(TOKENIZER_FILE), END_ID)
    return store.map_shards(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third is `held_out` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII that sanitising changes in each document, without exposing the values.

    Each row has a count per identifier kind, a checksum of those identifiers' spans, and a list of
    all spans formatted as `kind:start:end`.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
