"""Pipeline that converts raw documents into token shards for training.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
is the corpus directory, containing `documents.parquet` and `benchmark.parquet`. Every stage except
the last returns unmodified input rows, including extra columns. Empty input yields empty output.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from tillhouse.llm.jobs import TRAINING_MIX, export_and_read_tokens
from tillhouse.llm.language_id import fit_language_model, filter_by_language
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.tables import read_table
from tillhouse.session import build_session
from tillhouse.sources.folders import new_temp_folder_uri


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is one of the labels in the `lang` column.

    Texts that are null, empty or contain no letters are dropped. A row's `lang` and ID may be null
    or incorrect, and duplicate rows are kept or dropped together. If no row has a language label,
    the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Null and blank texts never match and are kept. Rows with a null ID are dropped. Among rows
    with the same ID, only the one whose text sorts first is considered.
    """
    return drop_near_duplicates(
        docs, JaccardConfig(shingle_words=5, min_similarity=0.8)
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item.

    Null and empty texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document is sampled at most twice and keeps its ID. Null and blank texts are excluded,
    null is treated as a separate source, and rows with the same ID and source are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards ordered by ID (nulls first) and return a manifest of their documents.

    Duplicate documents are all written. A null or empty text is encoded as a single EOS token.
    """
    return export_and_read_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the manifest of exported documents.

    Each stage writes Parquet to a subdirectory of `output_dir` named after the stage, and the
    shards are written to the `tokens` subdirectory. `output_dir` defaults to a new temporary
    directory in shared storage.
    """
    output_root = output_dir or new_temp_folder_uri(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        extra_args = [f"{output_root}/tokens"] if stage is write_tokens else []
        result = stage(spark, docs, sf_dir, *extra_args)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "corpus_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the results")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
