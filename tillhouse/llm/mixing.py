"""Mix sources to target weights by systematic sampling, using only native Spark expressions.

Each source gets a target word count, and each of its documents has `target / source size` expected
copies. These are summed cumulatively from a random offset, and a document is sampled once for
every integer in its interval. Its copy count is thus the expected value rounded up or down.
Documents are sorted by size, which keeps a source's word count within one document of its target.

Words are delimited by ASCII whitespace. Null or blank texts have size 0 and are never sampled. A
null source is treated as a separate source. Rows with the same `doc_id` and `source` (null-safe)
form one document: their sizes are summed and they are sampled together. Size ties are broken by a
hash of the id, so results are deterministic for a given seed regardless of partitioning. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.operators.ordering import (
    RANGE_OFFSET,
    RANGE_ID,
    number_rows,
    range_partition_and_sort,
)
from tillhouse.sources.folders import checkpointed, temporary_table

_WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are fixed-point multiples of 2 ** -24, so their sums are exact in any order.
_FRACTION_BITS = 24


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, nulls last. The total budget is `total_share`
    times the corpus word count. Each source is capped at `max_epochs` times its own word count, and
    any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document is sampled.

    Returns `doc_id`, its `size`, the `source_size` and `target` of its source, the sampled word
    count (`taken`), its `source` and its number of `copies`.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    word_counts_df = docs.groupBy("doc_id", F.struct("source").alias("key")).agg(
        F.sum(word_count).alias("size")
    )
    with temporary_table(word_counts_df) as sizes_df:
        sources_df = sizes_df.groupBy("key").agg(F.sum("size").alias("source_size"))
        joined_df = lookup_join(
            sizes_df,
            materialize_and_broadcast_if_small(
                _with_targets(_with_weights(sources_df, config), config)
            ),
            ["key"],
        )
        rate = F.col("target") / F.col("source_size") * (1 << _FRACTION_BITS)
        expected = F.when(F.col("size") > 0, F.round(rate).cast("long")).otherwise(0)
        cumulative_df = _with_prefix_sums(
            joined_df.withColumn("expected", expected), config.seed
        )

    end = F.pmod(
        F.xxhash64(F.lit(config.seed), "key"), F.lit(1 << _FRACTION_BITS)
    ) + F.col("so_far")
    start = end - F.col("expected")
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "key.source",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows of `docs`, unchanged and repeated according to the mix plan."""
    join_key = F.struct("doc_id", "source").alias("key")
    plan_df = (
        plan_mix(docs, config).filter(F.col("copies") > 0).select(join_key, "copies")
    )
    sample_df = lookup_join(
        docs.select(join_key, F.struct("*").alias("row")), plan_df, ["key"]
    )
    return sample_df.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _with_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    source = F.col("key.source")
    if isinstance(config.weights, Mapping):
        source_weights = {
            name: float(weight)
            for name, weight in config.weights.items()
            if name is not None
        }
        names = F.lit(list(source_weights)).cast("array<string>")
        configured_weight = F.map_from_arrays(
            names, F.lit(list(source_weights.values()))
        )[source]
        weight = F.when(source.isNull(), float(config.weights.get(None, 0))).otherwise(
            configured_weight
        )
        return checkpointed(
            sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
        )
    numbered_df = number_rows(sources_df, [source.asc_nulls_last()], "number", start=0)
    weight_array = F.lit([float(weight) for weight in config.weights])
    weight_index = (F.col("number") % len(config.weights)).cast("int")
    return numbered_df.withColumn("weight", F.get(weight_array, weight_index))


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until no further source reaches its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_epochs)
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * rate
        remaining = F.sum(size) * config.total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate_expr = F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        n_capped, next_rate = sources_df.agg(
            F.count_if(is_capped), next_rate_expr
        ).first()
        if n_capped == prev_n_capped or next_rate is None:
            return sources_df.select(
                "key", size, F.least(cap, weight * rate).alias("target")
            )
        rate = max(rate, next_rate)
        prev_n_capped = n_capped


def _with_prefix_sums(df: DataFrame, seed: int) -> DataFrame:
    """Add `so_far`, the inclusive running total of expected copies within each source.

    A large source spans many range partitions, each offset by the total of the preceding ones.
    """
    sorted_df = range_partition_and_sort(
        df, "key", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    total = F.sum("expected")
    preceding_total = (
        F.sum(total).over(Window.partitionBy("key").orderBy(RANGE_ID)) - total
    )
    offsets_df = sorted_df.groupBy("key", RANGE_ID).agg(
        preceding_total.alias("carried")
    )
    running_total = total.over(
        Window.partitionBy("key", RANGE_ID).orderBy(RANGE_OFFSET)
    )
    return sorted_df.join(offsets_df, ["key", RANGE_ID]).withColumn(
        "so_far", F.col("carried") + running_total
    )
