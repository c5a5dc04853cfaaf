"""Language identification with a string kernel.

Texts are compared with the blended-spectrum presence kernel: the number of shared character
n-grams of every length up to a limit, normalised so that self-similarity is 1. The model is a
one-vs-rest kernel ridge regression with 0/1 targets. The Nyström approximation restricts it to a
small set of landmark texts, which keeps the linear system small.

Presence features ignore frequency: one quoted paragraph can contribute as many n-grams as pages of
the main language. Each text is therefore scored in windows, and the window scores are averaged.

Matching is case-insensitive, and non-letter ASCII characters are treated as spaces. Each row is
scored independently on its full text, so nulls in other columns and duplicate rows have no effect.
A text that is null or has no letters is labelled `und` with score 0, as is every text if there was
no training data. Ties go to the language that sorts first by code point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    index_ranges,
    map_text_batches,
    get_string_buffers,
    build_string_array,
    make_text_udf,
    slice_by_bytes,
    to_valid_utf8,
)
from tillhouse.llm.tables import sample_per_label
from tillhouse.sources.folders import checkpointed

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size.
_NGRAM_HASH_BITS = 20
# 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_WINDOW_BYTES = 256
# Limit the text per matrix product so that the dense window-by-n-gram matrix fits in CPU cache.
_PRODUCT_BYTES = 48 << 10
# Lengths of the excerpts taken from each training text, at offsets derived from its hash.
_EXCERPT_CHARS = (8, 24, 80, 200, 256)
_TRAINING_TASKS = 12
_NGRAMS_PER_BATCH = 1 << 10


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regression in primal form, with one weight per n-gram and language.

    Scores are the kernel matrix `texts @ landmarks` times the coefficients. Precomputing
    `landmarks @ coefficients` reduces inference to one matrix product per batch.
    """

    languages: tuple[str, ...]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the top-scoring language for each text and its score, clipped to [0, 1]."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        windows, text_indices = _split_into_windows(texts)
        lengths = pc.utf8_length(windows).to_numpy()
        score_sums = np.zeros((len(texts), len(self.languages)))
        for chunk in slice_by_bytes(windows, _PRODUCT_BYTES):
            presence, indices = _match_known_ngrams(
                windows[chunk], self.max_gram, self.grams
            )
            scores = presence @ (
                self.weights.take(indices, axis=0) * (indices >= 0)[:, None]
            )
            np.add.at(score_sums, text_indices[chunk], scores * lengths[chunk, None])
        total_lengths = np.bincount(text_indices, lengths, len(texts))
        best_indices = np.where(
            total_lengths > 0, score_sums.argmax(axis=1), len(self.languages)
        )
        best_scores = (
            (score_sums.max(axis=1) / np.maximum(total_lengths, 1)).clip(0, 1).round(4)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), best_scores


def fit_language_model(
    labelled: DataFrame,
    max_texts_per_language: int = 2000,
    n_landmarks: int = 768,
    max_gram: int = 4,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with no language or no letters.

    At most `max_texts_per_language` rows per language are used; `doc_id` is only the sampling key.
    Rows with a null id are sampled by text, and rows are deduplicated by id and language.
    """
    training_df = labelled.select("doc_id", "lang", "text")
    sample_keys = ["doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))]
    sample_df = sample_per_label(
        training_df, "lang", max_texts_per_language, sample_keys
    )
    examples_df = checkpointed(
        _extract_excerpts(sample_df).repartition(_TRAINING_TASKS)
    )
    languages = tuple(
        sorted(row.lang for row in examples_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), max_gram, np.empty(0, np.int64), np.empty((0, 0), np.float32)
        )

    landmarks = _choose_landmarks(
        examples_df, max(n_landmarks // len(languages), 1), max_gram
    )
    equations = _build_normal_equations(examples_df, landmarks, languages, max_gram)
    landmark_kernel = sum(block.T @ block for block in landmarks.blocks())
    lhs, rhs = np.split(equations, [len(equations)], axis=1)
    coefficients = np.linalg.lstsq(lhs + ridge * landmark_kernel, rhs, rcond=1e-10)[0]
    weights = np.concatenate([block @ coefficients for block in landmarks.blocks()])
    return LanguageModel(
        languages, max_gram, landmarks.grams, weights.astype(np.float32)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, which is low for mixed texts and unknown languages."""
    predict_udf = make_text_udf(model.predict, "lang_pred string, score double")
    pred = F.col("lang_pred")
    predicted_df = docs.withColumn("lang_pred", predict_udf("text"))
    return predicted_df.withColumns(
        {"lang_pred": pred["lang_pred"], "score": pred["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages the model was trained on.
    """
    allowed = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )

    def passes_filter(texts: pa.Array) -> Columns:
        language, score = model.predict(texts)
        return [pc.and_(pc.is_in(language, allowed), score >= min_score)]

    return docs.filter(make_text_udf(passes_filter, "keep boolean")("text")["keep"])


def build_ngram_matrix(texts: pa.Array, max_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's text-by-n-gram presence matrix and the n-gram hash of each column.

    Rows are L2-normalised, so the dot product of two rows is the kernel value for their texts.
    """
    padding = " " * max_gram
    texts = pc.utf8_lower(
        pc.binary_join_element_wise(padding, texts.cast(pa.string()), padding, "")
    )
    data, _ = get_string_buffers(texts)
    data = np.where(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), data, ord(" ")
    )
    code_points = np.frombuffer(
        (str(data, "utf-8") + padding).encode("utf-32-le"), np.uint32
    )

    n_chars = len(code_points) - max_gram
    seen = np.zeros(1 << _NGRAM_HASH_BITS, bool)
    running_hash = np.zeros(n_chars, np.uint32)
    hashes = []
    for offset in range(max_gram):
        running_hash = (
            running_hash + code_points[offset : offset + n_chars]
        ) * _HASH_MULTIPLIER
        hashes.append((running_hash >> (32 - _NGRAM_HASH_BITS)).astype(np.intp))
        seen[hashes[-1]] = True

    ngrams = np.flatnonzero(seen)
    hash_to_column = np.empty(len(seen), np.int32)
    hash_to_column[ngrams] = np.arange(len(ngrams))
    row_starts = np.repeat(
        np.arange(len(texts)) * len(ngrams), pc.utf8_length(texts).to_numpy()
    )
    presence = np.zeros((len(texts), len(ngrams)), np.float32)
    for ngram_hashes in hashes:
        presence.ravel()[row_starts + hash_to_column[ngram_hashes]] = 1
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence, ngrams


def _split_into_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into evenly sized windows; return those with letters and their text indices."""
    data, offsets = get_string_buffers(texts)
    sizes = np.diff(offsets)
    n_windows = -(-sizes // _WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    window_indices = index_ranges(np.zeros_like(n_windows), n_windows)
    starts = (
        offsets[text_indices]
        + window_indices * sizes[text_indices] // n_windows[text_indices]
    )
    while (is_continuation_byte := data[starts] & 0xC0 == 0x80).any():
        starts -= is_continuation_byte
    windows = build_string_array(data, np.append(starts, len(data)))
    valid_indices = np.flatnonzero(pc.match_substring_regex(windows, r"\pL"))
    return windows.take(valid_indices), text_indices[valid_indices]


def _match_known_ngrams(
    texts: pa.Array, max_gram: int, known_ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the presence matrix and each column's index in `known_ngrams`, or -1 if absent."""
    presence, ngrams = build_ngram_matrix(texts, max_gram)
    indices = np.searchsorted(known_ngrams, ngrams) % len(known_ngrams)
    return presence, np.where(known_ngrams[indices] == ngrams, indices, -1)


@dataclass(frozen=True)
class _Landmarks:
    """A bit-packed n-gram-by-landmark presence matrix with per-landmark L2 scaling factors."""

    grams: np.ndarray
    bits: np.ndarray
    scales: np.ndarray

    def rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return (
            np.unpackbits(self.bits[indices], axis=1, count=len(self.scales))
            * self.scales
        )

    def blocks(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.grams), _NGRAMS_PER_BATCH):
            yield self.rows(slice(start, start + _NGRAMS_PER_BATCH))


def _extract_excerpts(labelled: DataFrame) -> DataFrame:
    text = to_valid_utf8()
    excerpts = [
        text.substr(
            F.pmod(
                F.hash(text, F.lit(size)), F.greatest(F.length(text) - size, F.lit(1))
            )
            + 1,
            F.lit(size),
        )
        for size in _EXCERPT_CHARS
    ]
    examples_df = labelled.select("lang", F.explode(F.array(*excerpts)).alias("text"))
    return examples_df.filter(F.col("text").rlike(r"\p{L}"))


def _choose_landmarks(
    examples_df: DataFrame, n_per_language: int, max_gram: int
) -> _Landmarks:
    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        presence, ngrams = build_ngram_matrix(batch["text"], max_gram)
        return batch["draw"], [ngrams[row > 0] for row in presence]

    hashed_df = examples_df.distinct().withColumn("draw", F.xxhash64("lang", "text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = hashed_df.withColumn("rank", rank).filter(
        F.col("rank") <= n_per_language
    )
    ngram_sets = map_text_batches(
        sample_df, extract_ngrams, "draw long, grams array<long>", _PRODUCT_BYTES
    )
    ngram_sets = [
        row.values.to_numpy() for row in ngram_sets.toArrow().sort_by("draw")["grams"]
    ]

    ngrams = np.flatnonzero(np.bincount(np.concatenate(ngram_sets)))
    bits = np.zeros((len(ngrams), (len(ngram_sets) + 7) // 8), np.uint8)
    for i, ngram_set in enumerate(ngram_sets):
        bits[np.searchsorted(ngrams, ngram_set), i // 8] |= 0x80 >> i % 8
    return _Landmarks(
        ngrams,
        bits,
        np.array([len(ngram_set) ** -0.5 for ngram_set in ngram_sets], np.float32),
    )


def _build_normal_equations(
    examples_df: DataFrame,
    landmarks: _Landmarks,
    languages: tuple[str, ...],
    max_gram: int,
) -> np.ndarray:
    """Compute `K.T @ [K, Y]` for the example-by-landmark kernel K and one-hot targets Y."""
    shape = len(landmarks.scales), len(landmarks.scales) + len(languages)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _PRODUCT_BYTES):
                presence, indices = _match_known_ngrams(
                    batch["text"][chunk], max_gram, landmarks.grams
                )
                kernel = presence[:, indices >= 0] @ landmarks.rows(
                    indices[indices >= 0]
                )
                labels = pc.index_in(
                    batch["lang"][chunk], pa.array(languages)
                ).to_numpy()
                augmented = np.hstack([kernel, np.eye(len(languages))[labels]])
                sums += augmented[:, : shape[0]].T @ augmented
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["sums"]
        )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    # A single partition is enough: each of the few training tasks emits one fixed-size matrix.
    partials_df = examples_df.mapInArrow(compute_partial_sums, "sums binary")
    (result,) = (
        partials_df.repartition(1)
        .mapInArrow(merge_partial_sums, "sums binary")
        .collect()
    )
    return np.frombuffer(result.sums).reshape(shape)
