"""Redact personal data (PII) and the terms that could be used to re-identify it.

Masking an address is not enough if the surname next to it occurs nowhere else. Following Sánchez
and Batet, "C-sanitized" (JASIST 2016), every identifier is a protected entity c, and a term t
discloses the fraction

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

of its information. This is 1 if the term always implies the entity, and 0 if they are independent.
Probabilities are fractions of all documents, and a term co-occurs with an entity if a document
contains both. A term that reaches the disclosure threshold is generalised, or removed if its
generalisation also does. An entity present in every document has no information to disclose, and
is only masked.

A risky term is replaced throughout each document in which it co-occurs with the entity. Documents
with no entities, including null and empty ones, are returned unchanged. Each row is a separate
document, even if its id is null or it is a duplicate. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    map_text_batches,
    offsets_to_parent_indices,
    make_text_udf,
    to_valid_utf8,
)
from tillhouse.llm.identifiers import Span, normalise_entity, find_identifiers
from tillhouse.llm.words import TokenizedTexts, plain_words, hash_strings
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import checkpointed, temporary_table

GENERALISED, REMOVED = "generalised", "removed"

_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long>>"
_KEPT_CHARS = 2


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and how much disclosure to allow.

    `names` are protected in addition to pattern-matched identifiers. Terms that disclose less than
    `max_disclosure` are allowed, however rare. Co-occurrence covers the whole document unless
    `window` limits it to that many words around the entity. `broader` maps words to their
    generalisations, such as a town to its region; other words keep their first two characters.
    """

    names: Sequence[str] = ()
    window: int | None = None
    max_disclosure: float = 0.9
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalise(self, words: pa.Array) -> pa.Array:
        """Return the generalised form of each word."""
        words = words.cast(pa.string())
        lookup_keys = pa.array([word.casefold() for word in self.broader], pa.string())
        mapped = pa.array(list(self.broader.values()), pa.string()).take(
            pc.index_in(words, lookup_keys)
        )
        prefixes = pc.utf8_slice_codeunits(words, 0, _KEPT_CHARS)
        truncated = pc.binary_join_element_wise(prefixes, "*", "")
        return pc.coalesce(
            mapped, pc.if_else(pc.equal(prefixes, words), words, truncated)
        )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise `text` and add `spans`, the ranges of the original text that were changed.

    Each span has a `kind` and `start` and `end` offsets in code points. Spans are sorted by start,
    then by kind: email, ip, card, phone, name. Terms have the kind `generalised` or `removed`.
    """
    detect_udf = make_text_udf(
        lambda texts: [find_identifiers(texts, policy.names)], _SPANS_SCHEMA
    )
    annotated_df = docs.select(
        F.struct("*").alias("row"), detect_udf("text")["spans"].alias("spans")
    )
    pii_df = annotated_df.filter(F.size("spans") > 0).withColumn(
        "key", F.monotonically_increasing_id()
    )
    pii_df = checkpointed(pii_df)

    sanitise_udf = make_text_udf(
        lambda *columns: _sanitise_batch(*columns, policy),
        f"text string, {_SPANS_SCHEMA}",
    )
    joined_df = pii_df.join(_find_risky_terms(docs, pii_df, policy), "key", "left")
    sanitised_df = joined_df.select(
        "row", sanitise_udf("row.text", "spans", "risky").alias("new")
    )
    sanitised_df = sanitised_df.select(
        F.col("row").withField("text", F.col("new.text")), "new.spans"
    )
    # Rescan the input for documents without PII to avoid shuffling them.
    combined_df = annotated_df.filter(F.size("spans") == 0).union(sanitised_df)
    return combined_df.select(
        F.col("row").withField("spans", F.col("spans")).alias("row")
    ).select("row.*")


def _find_risky_terms(
    docs: DataFrame, pii_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the hashes of terms that are `risky` for any of a document's entities, by `key`."""
    prior = F.col("n_entity") / docs.count()

    def is_risky(n_cooccurrences: Column) -> Column:
        pmi = F.log(n_cooccurrences / F.col("n_term")) - F.log(prior)
        return F.try_divide(pmi, -F.log(prior)) >= policy.max_disclosure

    with temporary_table(_extract_contexts(pii_df, policy)) as contexts_df:
        occurrences_df = lookup_join(
            _term_entity_occurrences(contexts_df),
            _compute_document_frequencies(docs, policy),
            ["term"],
        )
        # The lower document frequency bounds a pair's count, so most pairs are pruned up front.
        with temporary_table(
            occurrences_df.filter(is_risky(F.least("n_entity", "n_term")))
        ) as candidates_df:
            pair_counts_df = candidates_df.groupBy(
                "entity", "term", "n_entity", "n_term"
            ).count()
            risky_pairs_df = pair_counts_df.filter(is_risky(F.col("count")))
            matched_df = lookup_join(
                candidates_df, risky_pairs_df, ["entity", "term"], "left_semi"
            )
            return checkpointed(
                matched_df.groupBy("key").agg(F.collect_set("term").alias("risky"))
            )


def _term_entity_occurrences(contexts_df: DataFrame) -> DataFrame:
    """Return the co-occurring `entity` and `term` pairs for each document `key`.

    `n_entity` is the entity's document frequency. Entities with identical contexts are disclosed by
    the same terms, so they are deduplicated to one representative. This avoids a cross product of
    addresses and words for long address lists.
    """
    contexts_df = contexts_df.withColumn("context", F.xxhash64("key", "entities"))
    mentions_df = contexts_df.select("context", F.explode("entities").alias("entity"))
    entities_df = mentions_df.groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.bit_xor("context").alias("contexts")
    )
    deduplicated_df = entities_df.groupBy("n_entity", "contexts").agg(
        F.min("entity").alias("entity")
    )
    mentions_df = lookup_join(mentions_df, deduplicated_df.drop("contexts"), ["entity"])
    joined_df = lookup_join(mentions_df, contexts_df.drop("entities"), ["context"])
    return joined_df.select(
        "key", "entity", "n_entity", F.explode("terms").alias("term")
    )


def _term_hashes(words: TokenizedTexts, policy: SanitisationPolicy) -> np.ndarray:
    """Return the hash of each vocabulary word alongside the hash of its generalisation."""
    generalised = policy.generalise(words.vocabulary).dictionary_encode()
    generalised_hashes = hash_strings(generalised.dictionary)[
        generalised.indices.to_numpy()
    ]
    return np.column_stack([hash_strings(words.vocabulary), generalised_hashes])


def _word_ranges(
    word_offsets: np.ndarray, spans: Sequence[Span]
) -> tuple[list[range], np.ndarray]:
    """Return the range of words each span overlaps, and a mask of the words outside all spans."""
    starts = np.searchsorted(
        word_offsets[:, 1], [span.start for span in spans], side="right"
    )
    stops = np.searchsorted(word_offsets[:, 0], [span.end for span in spans])
    word_ranges = list(map(range, starts, stops))
    outside_spans = np.ones(len(word_offsets), bool)
    for word_range in word_ranges:
        outside_spans[word_range.start : word_range.stop] = False
    return word_ranges, outside_spans


def _extract_contexts(pii_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return `entities` with the distinct `terms` in their context.

    There is one row per document, or one per document and entity if the policy sets a window.
    """

    def extract_batch_contexts(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes = _term_hashes(words, policy)
        word_offsets = words.spans()
        keys, entities, terms = [], [], []
        for row, document in enumerate(batch.to_pylist()):
            doc_slice = slice(*words.bounds[row : row + 2])
            spans = [Span(**span) for span in document["spans"]]
            entity_hashes = hash_strings(
                pa.array([normalise_entity(document["text"], span) for span in spans])
            )
            if policy.window is None:
                contexts = [(np.unique(entity_hashes), slice(None))]
            else:
                contexts = _extract_context_windows(
                    word_offsets[doc_slice], spans, entity_hashes, policy.window
                )
            for context_entities, word_indices in contexts:
                keys.append(document["key"])
                entities.append(context_entities)
                terms.append(np.unique(hashes[words.codes[doc_slice][word_indices]]))
        return keys, entities, terms

    texts_df = pii_df.select("key", to_valid_utf8("row.text").alias("text"), "spans")
    return map_text_batches(
        texts_df,
        extract_batch_contexts,
        "key long, entities array<long>, terms array<long>",
    )


def _extract_context_windows(
    word_offsets: np.ndarray, spans: Sequence[Span], entities: np.ndarray, window: int
) -> list[tuple[list[int], np.ndarray]]:
    """Return each entity with the indices of non-identifier words within `window` words of it."""
    word_ranges, outside_spans = _word_ranges(word_offsets, spans)
    indices_by_entity: dict[int, list[np.ndarray]] = {}
    for entity, word_range in zip(entities.tolist(), word_ranges, strict=True):
        indices = np.arange(
            max(word_range.start - window, 0),
            min(word_range.stop + window, len(word_offsets)),
        )
        indices_by_entity.setdefault(entity, []).append(indices[outside_spans[indices]])
    return [
        ([entity], np.concatenate(indices))
        for entity, indices in indices_by_entity.items()
    ]


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count the documents containing each `term` across the whole corpus."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        hashes = _term_hashes(words, policy)
        doc_indices = offsets_to_parent_indices(words.bounds)
        terms, term_indices = np.unique(hashes, return_inverse=True)
        pair_keys = (
            term_indices.reshape(hashes.shape)[words.codes] * len(batch)
            + doc_indices[:, None]
        )
        pair_keys = np.sort(pair_keys, axis=None)
        distinct_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
        return terms, np.bincount(distinct_keys // len(batch), minlength=len(terms))

    partial_counts_df = map_text_batches(
        docs.select(to_valid_utf8().alias("text")), count_terms, "term long, n long"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("n").alias("n_term"))


def _sanitise_batch(
    texts: pa.Array,
    pii_spans: pa.Array,
    risky_terms: pa.Array,
    policy: SanitisationPolicy,
) -> Columns:
    words = plain_words(texts)
    hashes = _term_hashes(words, policy)
    word_offsets = words.spans()
    generalised = policy.generalise(words.vocabulary)
    sanitised_texts, all_spans = [], []
    for row, (spans, terms) in enumerate(
        zip(pii_spans.to_pylist(), risky_terms.to_pylist(), strict=True)
    ):
        spans = [Span(**span) for span in spans]
        replacements = {span: f"[{span.kind}]" for span in spans}
        if terms:
            doc_slice = slice(*words.bounds[row : row + 2])
            codes = words.codes[doc_slice]
            is_risky, is_generalisation_risky = np.isin(hashes[codes], terms).T
            for i in np.flatnonzero(
                is_risky & _word_ranges(word_offsets[doc_slice], spans)[1]
            ):
                offsets = word_offsets[doc_slice][i].tolist()
                if is_generalisation_risky[i]:
                    replacements[Span(REMOVED, *offsets)] = f"[{REMOVED}]"
                else:
                    replacements[Span(GENERALISED, *offsets)] = generalised[
                        codes[i]
                    ].as_py()
        sorted_spans = sorted(replacements, key=lambda span: span.start)
        sanitised_texts.append(
            _replace_spans(
                texts[row].as_py(),
                ((span, replacements[span]) for span in sorted_spans),
            )
        )
        all_spans.append(sorted_spans)
    return sanitised_texts, all_spans


def _replace_spans(text: str, replacements: Iterable[tuple[Span, str]]) -> str:
    """Replace spans in `text`. Overlapping spans are merged and use the first one's replacement."""
    parts, cursor = [], 0
    for span, replacement in replacements:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
