"""Text scoring with a Katz backoff language model (Katz, 1987).

    P(w | h) = c*(h w) / c(h)          if the n-gram `h w` was seen
             = alpha(h) P(w | h')      otherwise, where h' is h without its first word

`c*` is the Good-Turing discounted count. The backoff weight `alpha` redistributes exactly the discounted mass to
unseen words, so each context's probabilities sum to 1. The mass discounted from unigrams goes to the unknown word.

Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token. Every n-gram in the training data
is counted, keyed by a 61-bit hash. The count and backoff weight tables are partitioned by that hash.
"""

import json
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    extend_hash,
    sizes_to_offsets,
    concat_ranges,
    sum_lists,
    take_or_default,
)
from tallyhouse.llm.blocks import Block, Corpus, KeyTable
from tallyhouse.llm.parcels import PARCEL_SCHEMA, ShuffleRoute, unpack
from tallyhouse.llm.runtime import Columns, map_batches, materialize_rows
from tallyhouse.llm.words import split_words
from tallyhouse.sources.scratch import create_scratch_dir, temporary

SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Higher counts are considered reliable and discounted only by RESERVED_MASS, so no word ever has zero probability.
MAX_DISCOUNTED_COUNT = 5
RESERVED_MASS = 0.01
# Absolute discount for low counts when the counts of counts are too irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5
BASE_PSEUDO_COUNT = 0.1
LOOKUP_PASSES = 3

# The low three bits of a key store the n-gram order. The start and end tokens are unigram keys.
ORDER_BITS = np.uint64(7)
START = np.uint64(0x5A17_0000_0000_0001)
END = np.uint64(0xE0D0_0000_0000_0001)


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts from per-order counts of counts (N1, N2, ...). The last bucket covers all higher counts."""

    counts_of_counts: list[list[int]]
    tokens: int

    @property
    def order(self) -> int:
        return len(self.counts_of_counts)

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each count and reassigned to unseen words."""
        count_freqs = np.array(
            self.counts_of_counts[order - 1][: MAX_DISCOUNTED_COUNT + 1], float
        )
        low_counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            good_turing = (low_counts + 1) * count_freqs[1:] / count_freqs[:-1]
            normalizer = (
                1 - (MAX_DISCOUNTED_COUNT + 1) * count_freqs[-1] / count_freqs[0]
            )
            discount = (low_counts - good_turing) / normalizer
        discount = np.where(
            (normalizer > 0) & (discount > 0) & (discount < low_counts),
            discount,
            FALLBACK_DISCOUNT,
        )
        return np.concatenate([[0], discount, [RESERVED_MASS]])[
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
        ]

    def unknown_probability(self) -> float:
        """Return the probability of an out-of-vocabulary word."""
        count_freqs = self.counts_of_counts[0]
        return (
            float(
                self.freed(1, np.arange(1, len(count_freqs) + 1))
                @ count_freqs
                / self.tokens
            )
            if self.tokens
            else 1.0
        )

    def base_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities for `counts`, used as a baseline for the model."""
        vocab_size = sum(self.counts_of_counts[0]) + 1
        return (counts + BASE_PSEUDO_COUNT) / (
            self.tokens + BASE_PSEUDO_COUNT * vocab_size
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model: n-gram counts, log10 backoff weights per context, and discounts."""

    counts: KeyTable
    backoffs: KeyTable
    discounts: Discounts

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> "KatzModel":
        """Fit a model on the `text` column. Null text is treated as empty, and rows are not deduplicated."""
        if not 2 <= order <= ORDER_BITS:
            raise ValueError(f"the order must be from 2 to {ORDER_BITS}")
        counts_dir, backoffs_dir = (
            create_scratch_dir(docs.sparkSession, name)
            for name in ("counts", "backoffs")
        )
        with temporary():
            corpus = Corpus.of(docs, F.lit(0), split_words)
            totals_df, counts = corpus.count(
                partial(_count_ngrams, order), corpus.shards(order), counts_dir
            )
            discounts = Discounts(
                _counts_of_counts(counts, order), corpus.words + corpus.documents
            )
            shards = corpus.shards(order - 1)
            masses_df = corpus.map(
                partial(_context_masses, discounts, shards), PARCEL_SCHEMA, totals_df
            )
            return cls(
                counts,
                KeyTable.of_sums(masses_df, shards, _log_backoff_weights, backoffs_dir),
                discounts,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one `SCORE_COLUMNS` row per input row, even if its `doc_id` is null or duplicated.

        `score` is the text's log10 probability, `base_score` is the same under the smoothed unigram baseline, and
        `n_known` counts the tokens seen in training. A null or empty text contains only the end token. A model
        fitted on no rows treats every word as unknown and scores 0. Other columns are ignored.
        """
        order = self.discounts.order
        output_dir = create_scratch_dir(docs.sparkSession, "scores")
        with temporary():
            corpus = Corpus.of(docs, F.col("doc_id").cast("long"), split_words)
            counts_df = corpus.look_up(
                lambda block: _Ngrams(block, order).keys(), self.counts, LOOKUP_PASSES
            )
            backoffs_df = corpus.look_up(
                lambda block: _Ngrams(block, order - 1).keys(), self.backoffs
            )
            return materialize_rows(
                corpus.map(
                    partial(_score_block, self.discounts),
                    SCORE_COLUMNS,
                    counts_df,
                    backoffs_df,
                ),
                output_dir,
            )

    def save(self, path: str) -> None:
        """Save the model for use in other applications. `path` must be a directory that does not exist yet."""
        tables = {"counts": self.counts, "backoffs": self.backoffs}
        for name, table in tables.items():
            table.rows.write.parquet(f"{path}/{name}")
        metadata = {"discounts": vars(self.discounts)} | {
            name: table.shards.targets for name, table in tables.items()
        }
        self.counts.rows.sparkSession.range(1).select(
            F.lit(json.dumps(metadata))
        ).write.text(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by `save`."""
        metadata = json.loads(spark.read.text(f"{path}/summary").first().value)
        counts, backoffs = (
            KeyTable(
                spark.read.schema(PARCEL_SCHEMA).parquet(f"{path}/{name}"),
                ShuffleRoute(metadata[name]),
            )
            for name in ("counts", "backoffs")
        )
        return cls(counts, backoffs, Discounts(**metadata["discounts"]))


class _Ngrams:
    """The n-grams ending at each token of a block. Texts are padded with start and end tokens and concatenated."""

    def __init__(self, block: Block, order: int):
        self.sizes = block.sizes + 2
        self.position = concat_ranges(0, self.sizes).astype(np.int32)
        unigrams = np.append(block.hashes & ~ORDER_BITS | 1, [START, END])
        self._codes = np.where(
            self.position == 0, np.int32(len(unigrams) - 2), np.int32(len(unigrams) - 1)
        )
        self._codes[
            concat_ranges(sizes_to_offsets(self.sizes)[:-1] + 1, block.sizes)
        ] = block.codes
        # Unigrams are stored once each, and higher-order n-grams once per occurrence.
        keys_by_order, ngrams = [unigrams], (tokens := unigrams[self._codes])
        for length in range(2, order + 1):
            ngrams = extend_hash(np.roll(ngrams, 1), tokens) & ~ORDER_BITS | length
            keys_by_order.append(ngrams[self.position >= length - 1])
        self._listed = np.concatenate(keys_by_order)
        self._words = len(unigrams)
        self.order = order

    def keys(self) -> np.ndarray:
        """Return the sorted distinct n-gram keys."""
        sorted_keys = np.sort(self._listed)
        return sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]

    @cached_property
    def indexed(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct keys and an (order, token) matrix of indices into them, with -1 where no n-gram exists."""
        keys, inverse = np.unique(self._listed, return_inverse=True)
        indices = np.full((self.order, len(self.position)), -1, np.int32)
        indices[0] = inverse[self._codes]
        indices[1:][self.position >= np.arange(1, self.order)[:, None]] = inverse[
            self._words :
        ]
        return keys, indices

    def ending(self, order: int) -> np.ndarray:
        """Return the key index of the n-gram ending at each token."""
        return self.indexed[1][order - 1]

    def context(self, order: int) -> np.ndarray:
        """Return the key index of each token's context, the preceding `order - 1` tokens."""
        return np.where(self.ending(order) >= 0, np.roll(self.ending(order - 1), 1), -1)

    def seen_probability(
        self, order: int, counts: np.ndarray, discounts: Discounts
    ) -> np.ndarray:
        """Return the discounted probability of the n-gram ending at each token, or 0 if it is unseen."""
        ngram_counts = take_or_default(counts, self.ending(order))
        context_counts = (
            discounts.tokens
            if order == 1
            else take_or_default(counts, self.context(order))
        )
        return (ngram_counts - discounts.freed(order, ngram_counts)) / np.maximum(
            context_counts, 1
        )


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, indices = _Ngrams(block, order).indexed
    return keys, np.bincount(indices[indices >= 0])


def _counts_of_counts(counts: KeyTable, order: int) -> list[list[int]]:
    num_buckets = MAX_DISCOUNTED_COUNT + 2

    def build_histograms(batches):
        for keys, totals in (
            unpack(shard) for batch in batches for shard in batch["entries"]
        ):
            cells = (
                ((keys & ORDER_BITS).astype(np.int64) - 1) * num_buckets
                + np.minimum(totals, num_buckets)
                - 1
            )
            shard_histogram = np.bincount(cells[keys != START])
            yield {"cell": np.arange(len(shard_histogram)), "ngrams": shard_histogram}

    histogram = dict(
        map_batches(counts.rows, build_histograms, "cell long, ngrams long")
        .groupBy("cell")
        .sum("ngrams")
        .collect()
    )
    return [
        [
            histogram.get(order_index * num_buckets + bucket, 0)
            for bucket in range(num_buckets)
        ]
        for order_index in range(order)
    ]


def _context_masses(
    discounts: Discounts, shards: ShuffleRoute, block: Block, counts: np.ndarray
) -> Columns:
    """Compute a block's partial sums of discounted mass and lower-order mass over the words seen after each context.

    An n-gram with count c contributes 1/c of its terms per occurrence, so it is counted once across the corpus.
    """
    ngrams = _Ngrams(block, discounts.order)
    discounted_mass, lower_order_mass = np.zeros((2, len(counts)))
    for order in range(2, discounts.order + 1):
        has_ngram = ngrams.ending(order) >= 0
        ngram_counts = counts[ngrams.ending(order)[has_ngram]]
        contexts = ngrams.context(order)[has_ngram]
        discounted_mass += np.bincount(
            contexts,
            discounts.freed(order, ngram_counts) / counts[contexts] / ngram_counts,
            len(counts),
        )
        lower_order_mass += np.bincount(
            contexts,
            ngrams.seen_probability(order - 1, counts, discounts)[has_ngram]
            / ngram_counts,
            len(counts),
        )
    is_context = discounted_mass > 0
    return block.send(
        shards,
        ngrams.indexed[0][is_context],
        discounted_mass[is_context],
        lower_order_mass[is_context],
    )


def _log_backoff_weights(freed: np.ndarray, covered: np.ndarray) -> np.ndarray:
    return np.log10(freed / np.maximum(1 - covered, np.finfo(float).eps))


def _score_block(
    discounts: Discounts, block: Block, counts: np.ndarray, context_backoffs: np.ndarray
) -> Columns:
    ngrams = _Ngrams(block, discounts.order)
    backoffs = np.zeros(len(counts))
    backoffs[ngrams.indexed[0] & ORDER_BITS < discounts.order] = context_backoffs

    def log_probability(order: int) -> np.ndarray:
        if order == 1:
            unseen_log_probs = np.full(
                len(ngrams.position), np.log10(discounts.unknown_probability())
            )
        else:
            unseen_log_probs = take_or_default(
                backoffs, ngrams.context(order)
            ) + log_probability(order - 1)
        seen_probs = ngrams.seen_probability(order, counts, discounts)
        return np.log10(seen_probs, out=unseen_log_probs, where=seen_probs > 0)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return sum_lists(values[ngrams.position > 0], block.sizes + 1)

    word_counts = counts[ngrams.ending(1)]
    return {
        "doc_id": block.ids,
        "n_tokens": block.sizes + 1,
        "n_known": sum_by_document(word_counts > 0),
        "base_score": sum_by_document(
            np.log10(discounts.base_probability(word_counts))
        ),
        "score": sum_by_document(log_probability(discounts.order)),
    }
