"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between `id`s whose `text` differs by at most one code point edit.

    Each distinct string is expanded into itself and its single-character deletion variants.
    Strings that match after a deletion at the same position differ by a substitution, and a string
    that equals another's variant differs by an insertion. Every string in such a group is linked
    to one representative, which yields the same connected components as linking every pair.

    Strings are deduplicated first, so a group has at most one row per position and character of
    the alphabet, regardless of table size.
    """
    deduped = texts.groupBy("text").agg(F.min("id").alias("a"))
    exact_edges = lookup_join(texts, deduped, ["text"]).select(
        "a", F.col("id").alias("b")
    )

    text, pos = F.col("text"), F.col("gap")
    exploded = deduped.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    variant = F.when(pos == 0, text).otherwise(F.overlay(text, F.lit(""), pos, 1))
    variants = exploded.select("a", "gap", variant.alias("remainder"))
    insertion_match = F.min(F.when(pos == 0, F.col("a"))).over(
        Window.partitionBy("remainder").orderBy("gap")
    )
    substitution_match = F.min("a").over(Window.partitionBy("remainder", "gap"))
    fuzzy_edges = variants.select(
        "a", F.coalesce(insertion_match, substitution_match).alias("b")
    )
    return exact_edges.union(fuzzy_edges).filter(F.col("a") != F.col("b"))
