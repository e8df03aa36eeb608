"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

Both are byte-level models of words, with up to seven bytes of context. Only the highest-order n-grams are counted
per class. Their discounted probability mass goes to a shared Kneser-Ney backoff chain of continuation counts, so a
rare expression is about equally likely in both, while a new form of a known insult is still recognised by its stem.

A text's main feature is its toxic to non-toxic log-likelihood ratio, divided by its word count. Since a few words can
make a long text toxic, the ratio is also averaged over just its highest-scoring words. A logistic regression, fitted
on out-of-fold features, converts these ratios to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    find_sorted_indices,
    parent_indices,
    concat_ranges,
    reduce_lists,
    sum_lists,
    take_or_default,
)
from tallyhouse.llm.runtime import (
    Columns,
    map_batches,
    materialize_rows,
    text_batches,
    sanitized_text,
    with_text_columns,
)
from tallyhouse.llm.words import pad_with_spaces, split_terms, term_counts, utf8_bytes
from tallyhouse.operators.skew import skew_join, ensure_min_parallelism
from tallyhouse.session import make_unique_column_name
from tallyhouse.sources.scratch import temporary

SAMPLE_BYTES = 16 << 20
# Minimum size counted for each sampled text, so that the byte limit also bounds the row count.
SAMPLE_ROW_BYTES = 256
FOLDS = 4
# Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3+. High values reduce overfitting to chance occurrences.
DISCOUNTS = np.array([0, 0.95, 1.7, 2.2])
TOP_K_WORDS = 3
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 100
# Assumed fraction of texts whose label does not match their content, e.g. because the toxic part was truncated.
LABEL_NOISE = 0.005

# An n-gram is packed into a 64-bit integer, last byte lowest. No byte is 0, so its magnitude determines its order.
NGRAM_ORDER = 8
_MASKS = np.array([(1 << 8 * order) - 1 for order in range(NGRAM_ORDER + 1)], np.uint64)


@dataclass(frozen=True)
class LikelihoodRatios:
    """ln(P toxic / P non-toxic) for each n-gram seen in either class, and for unseen bytes after each context.

    For unseen bytes the shared lower orders cancel out. After an unknown context the ratio is 1 (log ratio 0).
    """

    ngrams: np.ndarray
    ngram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, nontoxic_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> "LikelihoodRatios":
        """Compute the ratios from sorted n-grams and their per-class counts."""
        seen = nontoxic_counts + toxic_counts > 0
        ngrams = ngrams[seen]
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        lower_order_probs = _lower_order_probabilities(ngrams)
        (nontoxic_probs, nontoxic_weights), (toxic_probs, toxic_weights) = (
            _interpolate(context_indices, counts[seen], lower_order_probs)
            for counts in (nontoxic_counts, toxic_counts)
        )
        ngram_ratios = np.log(toxic_probs / nontoxic_probs)
        context_ratios = np.log(toxic_weights / nontoxic_weights)
        return cls(
            ngrams,
            ngram_ratios.astype(np.float32),
            contexts,
            context_ratios.astype(np.float32),
        )

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the toxic to non-toxic log-likelihood ratio of each word."""
        occurrences, sizes = _extract_ngrams(words)
        ngrams, inverse = np.unique(occurrences, return_inverse=True)
        model_indices = find_sorted_indices(self.ngrams, ngrams)
        ratios = take_or_default(
            self.context_ratios, find_sorted_indices(self.contexts, ngrams >> 8)
        ).astype(float)
        ratios[model_indices >= 0] = self.ngram_ratios[
            model_indices[model_indices >= 0]
        ]
        return sum_lists(ratios[inverse], sizes)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: ln(1 + distinct words), the mean word ratio, and the means of the top 1, 2, ..."""
        words = split_terms(texts)
        text_indices, word_codes, _ = term_counts(words.codes, words.sizes)
        ratios = self.of_words(words.vocabulary)[word_codes]
        sizes = np.bincount(text_indices, minlength=len(texts))
        features = [np.log1p(sizes), sum_lists(ratios, sizes) / np.maximum(sizes, 1)]
        top_k_sum = 0
        ratios = np.maximum(ratios, 0)
        for k in range(1, TOP_K_WORDS + 1):
            max_ratios = reduce_lists(np.maximum, ratios, sizes)
            max_indices = np.flatnonzero(ratios == max_ratios[text_indices])
            ratios[
                max_indices[np.unique(text_indices[max_indices], return_index=True)[1]]
            ] = 0
            top_k_sum = top_k_sum + max_ratios
            features.append(top_k_sum / k)
        return np.column_stack(features)


@dataclass(frozen=True)
class Calibration:
    """Logistic regression from features to a probability, constrained to be non-decreasing in every ratio."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, sample_fractions: list[float]
    ) -> "Calibration":
        """Fit the regression, dropping ratios with negative weights, and correct the intercept for class sampling."""
        centred = features - features.mean(axis=0)
        while (coefficients := _fit_logistic_regression(centred, targets))[
            2:
        ].min() < 0:
            centred[:, 1 + coefficients[2:].argmin()] = 0
        prior_correction = np.log(sample_fractions[0] / sample_fractions[1])
        return cls(
            coefficients[0]
            + prior_correction
            - features.mean(axis=0) @ coefficients[1:],
            coefficients[1:],
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + features @ self.weights)


@dataclass(frozen=True)
class ToxicityModel:
    """Likelihood ratios and their calibration, which is None if either class had no training examples."""

    ratios: LikelihoodRatios
    calibration: Calibration | None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> "ToxicityModel":
        """Train on the texts whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        At most `sample_bytes` of text per class are sampled by text hash. This bounds the size of the model, which
        is collected and broadcast. Null ids and labels are ignored, and an id with both labels is treated as toxic.
        Texts are deduplicated, as are the words within each text.
        """
        with temporary():
            sample, sample_fractions = _sample_by_class(docs, labels, sample_bytes)
            ngrams, counts = _count_by_fold_and_class(sample)
            totals = counts.sum(axis=0)
            held_out = [
                _extract_sample_features(
                    sample.where(F.col("fold") == fold),
                    LikelihoodRatios.of(ngrams, *totals - counts[fold]),
                )
                for fold in range(FOLDS)
            ]
        features, targets = map(np.concatenate, zip(*held_out))
        calibration = (
            Calibration.fit(features, targets, sample_fractions)
            if 0 < targets.sum() < len(targets)
            else None
        )
        return cls(LikelihoodRatios.of(ngrams, *totals), calibration)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add the probability that each `text` is toxic as `column`, replacing any existing column with that name.

        Each row is scored independently, using only its text. A text that is null or has no words scores 0, as does
        every text if either class had no training examples.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_columns(
            docs,
            lambda texts: {column: broadcast_model.value.probabilities(texts)},
            f"`{column}` double",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        column = make_unique_column_name(docs)
        return self.score(docs, column).where(F.col(column) < threshold).drop(column)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probabilities for a batch of texts."""
        if self.calibration is None:
            return np.zeros(len(texts))
        features = self.ratios.evidence(texts)
        return np.where(features[:, 0] > 0, self.calibration.probabilities(features), 0)


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte of each word and at its trailing space, and the count per word."""
    data, offsets = utf8_bytes(pad_with_spaces(words))
    sizes = np.diff(offsets)
    padded = np.concatenate([np.zeros(NGRAM_ORDER, np.uint8), data])
    windows = np.lib.stride_tricks.sliding_window_view(padded, NGRAM_ORDER)[1:]
    position = concat_ranges(0, sizes)
    ngrams = (
        np.ascontiguousarray(windows).view(">u8").ravel()
        & _MASKS[np.minimum(position + 1, NGRAM_ORDER)]
    )
    return ngrams[position > 0], sizes - 1


def _interpolate(
    context_indices: np.ndarray, counts: np.ndarray, lower_order_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's probability under interpolated absolute discounting, and each context's backoff weight."""
    totals = np.bincount(context_indices, counts)
    discounts = DISCOUNTS.take(counts, mode="clip")
    weights = np.where(
        totals > 0, np.bincount(context_indices, discounts) / np.maximum(totals, 1), 1
    )
    return (counts - discounts) / np.maximum(totals, 1)[context_indices] + weights[
        context_indices
    ] * lower_order_probs, weights


def _lower_order_probabilities(ngrams: np.ndarray) -> np.ndarray:
    """Return the Kneser-Ney probability of each n-gram's last byte, with its first byte dropped from the context.

    `ngrams` must be distinct. A suffix's continuation count is the number of distinct bytes seen before it in either
    class.
    """
    probabilities = np.full(len(ngrams), 1 / 256)
    has_context = ngrams > _MASKS[1]
    if has_context.any():
        orders = np.searchsorted(_MASKS, ngrams[has_context])
        suffixes, inverse, continuation_counts = np.unique(
            ngrams[has_context] & _MASKS[orders - 1],
            return_inverse=True,
            return_counts=True,
        )
        context_indices = np.unique(suffixes >> 8, return_inverse=True)[1]
        probabilities[has_context] = _interpolate(
            context_indices, continuation_counts, _lower_order_probabilities(suffixes)
        )[0][inverse]
    return probabilities


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> tuple[DataFrame, list[float]]:
    """Return a sample of up to `max_bytes` of distinct labelled texts per class, and each class's sampling fraction.

    Sampling uses only hashes and sizes, so only the selected texts are shuffled.
    """
    fingerprint = F.xxhash64(sanitized_text()).alias("fingerprint")
    size = F.greatest(F.octet_length(sanitized_text()), F.lit(SAMPLE_ROW_BYTES)).alias(
        "size"
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_sizes = materialize_rows(docs.select("doc_id", fingerprint, size))
    labelled = skew_join(
        doc_sizes,
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        ["doc_id"],
    )
    # Levels are log-scale hash buckets. At any data size each holds about 4% of the texts up to it, and there are
    # at most 1,000 of them.
    level = F.floor(16 * F.log2(F.shiftrightunsigned("fingerprint", 2) + 1))
    candidates = (
        labelled.groupBy("fingerprint", "size")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("level", level)
    )
    candidates = materialize_rows(candidates.where(F.col("size") <= max_bytes))
    levels = sorted(candidates.groupBy("toxic", "level").sum("size").collect())

    sample_filter, sample_fractions = F.lit(False), []
    for label in (0, 1):
        class_levels = [row for row in levels if row.toxic == label]
        cumulative_bytes = list(accumulate(row[2] for row in class_levels))
        n_selected = sum(total <= max_bytes for total in cumulative_bytes)
        sample_fractions.append(
            cumulative_bytes[n_selected - 1] / cumulative_bytes[-1]
            if n_selected
            else 1.0
        )
        if n_selected:
            sample_filter |= (F.col("toxic") == label) & (
                F.col("level") <= class_levels[n_selected - 1].level
            )
    selected = F.broadcast(
        candidates.where(sample_filter).select("fingerprint", "toxic")
    )
    sample = (
        docs.select(fingerprint, sanitized_text().alias("text"))
        .join(selected, "fingerprint")
        .distinct()
    )
    return (
        ensure_min_parallelism(
            materialize_rows(
                sample.withColumn("fold", F.pmod("fingerprint", F.lit(FOLDS)))
            )
        ),
        sample_fractions,
    )


def _count_by_fold_and_class(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted n-grams and their counts, indexed by fold, class and n-gram."""
    count_columns = [f"cell_{group_id}" for group_id in range(2 * FOLDS)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches):
            words = split_terms(batch["text"])
            text_indices, word_codes, _ = term_counts(words.codes, words.sizes)
            group_ids = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
                text_indices
            ]
            occurrences, sizes = _extract_ngrams(words.vocabulary)
            ngrams, inverse = np.unique(occurrences, return_inverse=True)
            word_indices, counts = parent_indices(sizes), {}
            for group_id, name in enumerate(count_columns):
                doc_frequencies = np.bincount(
                    word_codes[group_ids == group_id], minlength=len(sizes)
                )
                counts[name] = np.bincount(
                    inverse, doc_frequencies[word_indices]
                ).astype(np.int32)
            yield {"ngram": ngrams.view(np.int64)} | counts

    partial_counts = map_batches(
        sample,
        count_ngrams,
        ", ".join(["ngram long", *[f"{name} int" for name in count_columns]]),
    )
    table = (
        partial_counts.groupBy("ngram")
        .agg(*[F.sum(name).cast("int").alias(name) for name in count_columns])
        .toArrow()
    )
    ngrams = table["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], np.stack(
        [table[name].to_numpy()[order] for name in count_columns]
    ).reshape(FOLDS, 2, len(order))


def _extract_sample_features(
    sample: DataFrame, ratios: LikelihoodRatios
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of the sampled texts."""
    broadcast_ratios = sample.sparkSession.sparkContext.broadcast(ratios)
    rows = with_text_columns(
        sample,
        partial(_extract_batch_features, broadcast_ratios),
        "evidence array<double>",
    )
    table = (
        rows.select("fingerprint", "toxic", "evidence").toArrow().sort_by("fingerprint")
    )
    broadcast_ratios.destroy()
    return (
        np.array(table["evidence"].to_pylist()).reshape(-1, 2 + TOP_K_WORDS),
        table["toxic"].to_numpy(),
    )


def _extract_batch_features(ratios: Broadcast, texts: pa.Array) -> Columns:
    return {"evidence": list(ratios.value.evidence(texts))}


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method and return the intercept followed by the weights.

    Each iteration fits the posterior probability that a text is toxic given the current model and its noisy label
    (an EM step), so a few mislabelled texts cannot pull the weights towards zero.
    """
    features = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-6, *[RIDGE_PENALTY] * (features.shape[1] - 1)])
    toxic_likelihood = np.where(targets, 1 - LABEL_NOISE, LABEL_NOISE)
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        fitted = _logistic(features @ coefficients)
        posterior = (
            fitted
            * toxic_likelihood
            / (fitted * toxic_likelihood + (1 - fitted) * (1 - toxic_likelihood))
        )
        hessian = (features.T * (fitted * (1 - fitted))) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (posterior - fitted) - penalty @ coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
