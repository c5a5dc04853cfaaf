"""A toxicity classifier trained to be insensitive to mentions of identity terms.

The model is a logistic regression on words and word stems associated with toxic texts. For each
labelled text that contains identity terms, counterfactuals are generated by swapping or removing
those terms. Logit differences between a text and its counterfactuals are penalised. This is
counterfactual logit pairing, from Garg et al., "Counterfactual Fairness in Text Classification
through Robustness" (AIES 2019).

Weights are non-negative, so benign words cannot offset abusive ones. A null or empty text gets the
model's minimum score. Each row is scored independently on its full text, so duplicate rows and
nulls in other columns have no effect. A model trained with no toxic examples always scores 0, and
one trained with no clean examples always scores 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    build_list_array,
    map_text_batches,
    offsets_to_parent_indices,
    make_text_udf,
    to_valid_utf8,
)
from tillhouse.llm.tables import sample_per_label
from tillhouse.llm.words import TokenizedTexts, plain_words
from tillhouse.sources.folders import checkpointed, temporary_table

# Single words that name a group by sexuality, gender, origin, religion, age or disability.
IDENTITY_TERMS = (
    *("lesbian", "gay", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    *(
        "woman",
        "women",
        "man",
        "men",
        "female",
        "male",
        "transgender",
        "trans",
        "nonbinary",
    ),
    *(
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
    ),
    *(
        "indian",
        "latina",
        "latino",
        "mexican",
        "white",
        "immigrant",
        "immigrants",
        "refugees",
    ),
    *(
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "christians",
        "hindu",
        "jew",
        "jewish",
    ),
    *("jews", "muslim", "muslims", "protestant", "sikh"),
    *("elderly", "teenager", "blind", "deaf", "disabled"),
)
THRESHOLD = 0.7

# A word's stems are the full word and its prefixes of these lengths.
_STEM_CHARS = range(3, 9)
_WORD_END = " "
# The maximum G statistic expected by chance among about 100,000 uninformative stems.
_CHANCE_EVIDENCE = 20
# A stem is ignored up to this multiple of its average frequency in clean texts.
_CLEAN_MARGIN = 4
# Number of counterfactual substitutions per identity term.
_SWAPS = 3
_TRAINING_TASKS = 6
_TRAINING_SLICE_BYTES = 256 << 10
_BATCH_SIZE = 4096
_MAX_STEPS, _TOLERANCE = 50, 1e-5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most `max_texts_per_label` rows are sampled per class, and class weights are balanced. The
    features are the top `max_stems` stems whose G statistic for the toxic class is at least
    `min_evidence`. `pairing` is the weight of the counterfactual penalty relative to the log loss.
    """

    max_texts_per_label: int = 4000
    max_stems: int = 1024
    min_evidence: float = 6.0
    ridge: float = 0.005
    pairing: float = 5.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class StemFeatures:
    """The selected stems, their scale factors, and their per-word frequencies in clean text.

    A stem that ends in a space is a whole word.
    """

    names: tuple[str, ...]
    scales: np.ndarray
    clean_rates: np.ndarray

    def __len__(self) -> int:
        return len(self.names)

    def features(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-stem feature matrix as COO rows, columns and values.

        Only occurrences above the clean-text allowance count, normalised by the square root of the
        text length. Isolated words in a long text add little, while an abusive paragraph stands out.
        """
        rows, columns, counts = _count_stems(words, pa.array(self.names, pa.string()))
        lengths = np.diff(words.bounds)[rows]
        excess = np.maximum(
            counts - _CLEAN_MARGIN * self.clean_rates[columns] * lengths, 0
        )
        return (
            rows,
            columns,
            self.scales[columns] * np.log1p(excess / np.sqrt(1 + lengths / 100)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per stem."""

    stems: StemFeatures
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        rows, columns, values = self.stems.features(plain_words(texts))
        weighted_sums = np.bincount(rows, values * self.weights[columns], len(texts))
        return _sigmoid(weighted_sums + self.intercept)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Texts are deduplicated, and a text is toxic if any of its labels is. For rows with duplicate
    ids, the text that sorts first is used.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    sampled_labels = sample_per_label(valid_labels, "toxic", config.max_texts_per_label)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    label = F.max("toxic").alias("toxic")
    unique_docs = labelled_docs.groupBy("doc_id").agg(
        to_valid_utf8(F.min("text")).alias("text"), label
    )
    examples = checkpointed(
        unique_docs.groupBy("text").agg(label).repartition(_TRAINING_TASKS)
    )
    n_toxic, n_clean = examples.agg(
        *(F.count_if(F.col("toxic") == y) for y in (1, 0))
    ).first()
    if not n_toxic or not n_clean:
        empty = np.empty(0)
        return ToxicityModel(
            StemFeatures((), empty, empty), empty, np.inf if n_toxic else -np.inf
        )

    stems = _select_stem_features(examples, n_toxic, n_clean, config)
    if not stems:
        return ToxicityModel(stems, np.empty(0), float(np.log(n_toxic / n_clean)))
    features = _extract_features(examples, stems, config).toArrow()
    originals, deltas = (
        features.filter(pc.field("swapped") == is_swapped)
        for is_swapped in (False, True)
    )
    penalty = config.ridge * np.eye(len(stems))
    for batch in deltas.to_batches(_BATCH_SIZE):
        delta = _to_dense_matrix(batch, len(stems))
        penalty += config.pairing / len(deltas) * (delta.T @ delta)
    weights, intercept = _fit_logistic_regression(
        _to_dense_matrix(originals, len(stems)), originals["toxic"].to_numpy(), penalty
    )
    return ToxicityModel(stems, weights, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` columns. `predicted` is 1 if `score >= threshold`, else 0."""
    score_udf = make_text_udf(lambda texts: [model.scores(texts)], "score double")
    scored = docs.withColumn("score", score_udf("text")["score"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their prefixes of each length, null where a word is too short."""
    vocabulary = vocabulary.cast(pa.string())
    yield pc.binary_join_element_wise(vocabulary, _WORD_END, "")
    lengths = pc.utf8_length(vocabulary)
    for prefix_length in _STEM_CHARS:
        stem = pc.utf8_slice_codeunits(vocabulary, 0, prefix_length)
        yield pc.if_else(pc.greater_equal(lengths, prefix_length), stem, None)


def _count_stems(
    words: TokenizedTexts, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, stem index and count of each (text, stem) pair that occurs."""
    text_indices = offsets_to_parent_indices(words.bounds)
    flat_indices = []
    for vocab_stems in _extract_stems(words.vocabulary):
        stem_indices = (
            pc.index_in(vocab_stems, stems).fill_null(-1).take(words.codes).to_numpy()
        )
        matched = np.flatnonzero(stem_indices >= 0)
        flat_indices.append(text_indices[matched] * len(stems) + stem_indices[matched])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(flat_indices, max(len(stems), 1)), counts


def _select_stem_features(
    examples: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> StemFeatures:
    """Select the stems that are significantly more common in toxic texts, using a G-test.

    A stem's scale is the log ratio of its relative document frequencies in toxic and clean texts,
    shrunk when the G statistic is low. The ridge penalty is thus strongest on the least
    informative stems.
    """

    def count_batch_stems(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        stems = pc.unique(
            pa.chunked_array(list(_extract_stems(words.vocabulary)))
        ).drop_null()
        rows, columns, term_counts = _count_stems(words, stems)
        labels = batch["toxic"].to_numpy()[rows]
        count_weights = labels, 1 - labels, term_counts * (1 - labels)
        return stems, *(
            np.bincount(columns, weights, len(stems)) for weights in count_weights
        )

    partial_counts = map_text_batches(
        examples,
        count_batch_stems,
        "stem string, toxic double, clean double, uses double",
    )
    counts = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    n_total = n_toxic + n_clean
    log_likelihood = _log_likelihood(toxic_count, n_toxic) + _log_likelihood(
        clean_count, n_clean
    )
    g_statistic = 2 * (
        log_likelihood - _log_likelihood(toxic_count + clean_count, n_total)
    )
    log_ratio = F.log(
        (toxic_count / n_toxic + 1 / n_total) / (clean_count / n_clean + 1 / n_total)
    )
    scale = log_ratio * g_statistic / (g_statistic + _CHANCE_EVIDENCE)
    with temporary_table(counts) as counts:
        n_clean_words = (
            counts.filter(F.col("stem").endswith(_WORD_END))
            .agg(F.sum("uses"))
            .first()[0]
        )
        clean_rate = (F.col("uses") + 1) / ((n_clean_words or 0) + 1)
        significant_stems = counts.filter(
            (g_statistic >= config.min_evidence) & (log_ratio > 0)
        )
        top_stems = significant_stems.orderBy(g_statistic.desc(), "stem").limit(
            config.max_stems
        )
        names, scales, clean_rates = (
            top_stems.select("stem", scale, clean_rate).toArrow().columns
        )
    return StemFeatures(
        tuple(names.to_pylist()), scales.to_numpy(), clean_rates.to_numpy()
    )


def _log_likelihood(successes: Column, n_trials: int) -> Column:
    return sum(
        F.coalesce(n * F.log(n / n_trials), F.lit(0.0))
        for n in (successes, n_trials - successes)
    )


def _generate_counterfactuals(
    words: TokenizedTexts, config: TrainingConfig
) -> Iterator[TokenizedTexts]:
    """Yield variants of the texts with identity terms swapped, then with them removed."""
    terms = plain_words(pa.array(config.identity_terms, pa.string())).vocabulary
    term_indices = pc.index_in(words.vocabulary, terms)
    if term_indices.null_count == len(term_indices):
        return
    shifts = {len(terms) * step // (_SWAPS + 1) for step in range(1, _SWAPS + 1)} - {0}
    swaps = [
        terms.take(np.roll(np.arange(len(terms)), shift)) for shift in sorted(shifts)
    ]
    for replacements in (*swaps, pa.array([""] * len(terms), terms.type)):
        yield replace(
            words,
            vocabulary=pc.coalesce(replacements.take(term_indices), words.vocabulary),
        )


def _extract_features(
    examples: DataFrame, stems: StemFeatures, config: TrainingConfig
) -> DataFrame:
    """Return each example's features, plus its nonzero counterfactual deltas flagged `swapped`."""

    def build_matrix(words: TokenizedTexts) -> np.ndarray:
        dense = np.zeros((len(words.texts), len(stems)), np.float32)
        rows, columns, values = stems.features(words)
        dense[rows, columns] = values
        return dense

    def extract_batch_features(batch: pa.RecordBatch) -> Columns:
        words = plain_words(batch["text"])
        originals = build_matrix(words)
        deltas = (
            originals - build_matrix(variant)
            for variant in _generate_counterfactuals(words, config)
        )
        features = np.vstack(
            [originals, *(delta[delta.any(axis=1)] for delta in deltas)]
        )
        rows, columns = features.nonzero()
        offsets = np.searchsorted(rows, np.arange(len(features) + 1))
        return (
            np.arange(len(features)) >= len(originals),
            np.pad(batch["toxic"], (0, len(features) - len(originals))),
            build_list_array(columns, offsets),
            build_list_array(features[rows, columns], offsets),
        )

    schema_ddl = "swapped boolean, toxic int, columns array<int>, values array<float>"
    return map_text_batches(
        examples, extract_batch_features, schema_ddl, _TRAINING_SLICE_BYTES
    )


def _to_dense_matrix(
    sparse_rows: pa.Table | pa.RecordBatch, n_features: int
) -> np.ndarray:
    dense = np.zeros((len(sparse_rows), n_features), np.float32)
    rows = pc.list_parent_indices(sparse_rows["columns"])
    dense[rows, pc.list_flatten(sparse_rows["columns"])] = pc.list_flatten(
        sparse_rows["values"]
    )
    return dense


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights w >= 0 and an intercept that minimise the log loss plus `w @ penalty @ w / 2`.

    Uses projected Newton steps on the weights not clamped at 0, with a backtracking line search.
    """
    signs = 2.0 * labels - 1
    sample_weights = 0.5 / np.bincount(labels)[labels]
    features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    penalty = np.pad(penalty, (0, 1))
    lower_bounds = np.append(np.zeros(len(penalty) - 1), -np.inf)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return signs * (features @ weights.astype(np.float32))

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -compute_margins(weights))
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(len(penalty))
    for _ in range(_MAX_STEPS):
        error_probs = _sigmoid(-compute_margins(weights))
        gradient = (
            penalty @ weights
            - (sample_weights * signs * error_probs).astype(np.float32) @ features
        )
        free_indices = np.flatnonzero(
            (weights > lower_bounds + _TOLERANCE) | (gradient < 0)
        )
        weighted_features = features[:, free_indices].T * np.sqrt(
            sample_weights * error_probs * (1 - error_probs), dtype=np.float32
        )
        hessian = (
            weighted_features @ weighted_features.T
            + penalty[np.ix_(free_indices, free_indices)]
        )
        step = gradient.copy()
        step[free_indices] = np.linalg.solve(hessian, gradient[free_indices])
        candidates = (
            np.maximum(weights - step / 2**halvings, lower_bounds)
            for halvings in range(20)
        )
        target_loss = compute_loss(weights) * (1 - _TOLERANCE)
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < target_loss
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
