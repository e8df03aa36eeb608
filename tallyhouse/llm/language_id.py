"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, with one
bit per language in each slot, so a few probes and a bitwise AND give a bitmask of the languages containing an n-gram.
Hits are counted per text and language. Given a filter's false positive rate p, (hits / n-grams - p) / (1 - p)
estimates the true share of the text's n-grams in that language. The language with the highest share is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import extend_hash, parent_indices, slice_by_size, sum_lists
from tallyhouse.llm.runtime import (
    BATCH_BYTES,
    ROW_BYTES,
    Columns,
    map_batches,
    materialize_rows,
    text_batches,
    sanitized_text,
    with_text_columns,
)
from tallyhouse.llm.words import pad_with_spaces, code_points, split_terms, utf8_bytes
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.sources.scratch import temporary

UNDETERMINED = "und"
NOT_A_LETTER = r"[^\pL\pM]+"
LONGEST_NGRAM = 5
NUM_BLOOM_HASHES = 3
MAX_FILTER_BYTES = 256 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `slots` has one row per slot, where bit i corresponds to `languages[i]`."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        slot_bits: int = 22,
        min_share: float = 1e-6,
        min_relative_share: float = 0.2,
    ) -> "LanguageFilters":
        """Fit the filters on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

        In a large corpus, almost any n-gram appears as noise in every language. An n-gram is therefore added to a
        language's filter only if its share of that language's n-grams is at least `min_share` and at least
        `min_relative_share` times its highest share in any language.
        Each filter has `2 ** slot_bits` slots and at most `1 / min_share` entries, regardless of corpus size.
        """
        labelled = docs.where("lang IS NOT NULL").select(
            F.col("lang").cast("string"), sanitized_text().alias("text")
        )
        with temporary():
            batch_counts = map_batches(
                ensure_min_parallelism(labelled),
                _count_ngrams,
                "lang string, ngram long, n long",
            )
            counts = materialize_rows(
                batch_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
            )
            max_langs = 8 * (MAX_FILTER_BYTES >> slot_bits)
            totals = dict(
                counts.groupBy("lang")
                .sum("n")
                .orderBy(F.desc("sum(n)"), "lang")
                .take(max_langs + 1)
            )
            if len(totals) > max_langs:
                raise ValueError(
                    f"filters of {slot_bits} slot bits hold {max_langs} languages at most"
                )
            slots = np.zeros((1 << slot_bits, -(-len(totals) // 8)), np.uint8)
            if totals:
                lang_idx = (
                    F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
                )
                share = (
                    F.col("n")
                    / F.lit([float(total) for total in totals.values()])[lang_idx]
                )
                shares = counts.withColumns({"language": lang_idx, "share": share})
                threshold = (
                    F.max("share").over(Window.partitionBy("ngram"))
                    * min_relative_share
                )
                members = shares.withColumn(
                    "needed", F.greatest(threshold, F.lit(min_share))
                ).where("share >= needed")
                _set_bits(slots, members.select("language", "ngram"))
        return cls(list(totals), slots)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and `score`, the predicted language's n-gram share corrected for false positives.

        Each row is scored independently, using only `text`. Null texts and texts without letters get `und` with score
        0, as do all texts if the model has no languages. Ties go to the language with more training text.
        """
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(self)
        predict = partial(_predict, broadcast_filters, self.false_positive_rates())
        return with_text_columns(docs, predict, "lang_pred string, score double")

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        bit_counts = [
            np.count_nonzero(_get_bit(self.slots, lang_idx))
            for lang_idx in range(len(self.languages))
        ]
        return (np.array(bit_counts) / len(self.slots)) ** NUM_BLOOM_HASHES

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram."""
        return np.bitwise_and.reduce(
            [
                self.slots.take(positions, axis=0)
                for positions in _bloom_positions(ngrams, len(self.slots))
            ]
        )


@dataclass(frozen=True)
class _Windows:
    """Dictionary-encoded sliding windows over space-padded words: the longest n-gram starting at each character.

    Every n-gram is a prefix of a window, and most windows repeat across words, so hashing and probing run once per
    distinct window. `spellings` has one column per distinct window, `codes` indexes into those columns, and `sizes`
    holds the number of windows per word. Windows truncated at the end of a word are zero-padded.
    """

    spellings: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Windows":
        padded = pad_with_spaces(words)
        characters = code_points(utf8_bytes(padded)[0])
        sizes = pc.utf8_length(padded).to_numpy()
        ends = np.cumsum(sizes) - 1
        base = int(characters.max(initial=0)) + 1
        window_chars = np.empty(
            (LONGEST_NGRAM, len(characters)), np.min_scalar_type(base)
        )
        window_chars[0] = characters
        for offset in range(1, LONGEST_NGRAM):
            window_chars[offset, :-1] = window_chars[offset - 1, 1:]
            window_chars[offset, ends] = 0
        return cls(*_distinct_columns(window_chars, base), sizes)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per distinct window, over each word's windows."""
        return sum_lists(values.take(self.codes), self.sizes)


def _distinct_columns(digits: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns and inverse indices, like `np.unique` but without the expensive sort.

    Each column is encoded as an integer key in the given base. Partial keys are dictionary-encoded whenever the next
    digit could overflow.
    """
    keys = np.zeros(digits.shape[1], np.int64)
    for row in digits:
        if keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            _, keys = _dictionary_encode(keys)
        keys *= base
        keys += row
    distinct_keys, codes = _dictionary_encode(keys)
    distinct_indices = np.empty(len(distinct_keys), np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    return digits.take(distinct_indices, axis=1), codes


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _hash_ngrams(windows: _Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length n, yield the indices of the distinct windows starting with an n-gram, and the n-gram hashes."""
    hashes = np.zeros(windows.spellings.shape[1], np.uint64)
    for offset, characters in enumerate(windows.spellings):
        hashes = extend_hash(hashes, characters)
        window_ids = np.flatnonzero(characters if offset else characters != ord(" "))
        yield window_ids, hashes[window_ids]


def _bloom_positions(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    step = ngrams >> 32 | 1
    for hash_idx in range(NUM_BLOOM_HASHES):
        yield (ngrams + hash_idx * step & np.uint64(num_slots - 1)).view(np.int64)


def _get_bit(masks: np.ndarray, bit_idx: int) -> np.ndarray:
    return masks[:, bit_idx // 8] >> bit_idx % 8 & 1


def _rebatch_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch by language and split it by size, so words and n-grams repeat more within each output batch."""
    for batch in batches:
        order = pc.sort_indices(batch["lang"])
        sizes = pc.binary_length(batch["text"]).take(order).to_numpy() + ROW_BYTES
        for chunk in slice_by_size(sizes, BATCH_BYTES):
            yield batch.take(order[chunk])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in text_batches(_rebatch_by_language(batches)):
        for language in batch["lang"].unique():
            words = split_terms(
                batch["text"].filter(pc.equal(batch["lang"], language)), NOT_A_LETTER
            )
            windows = _Windows.of(words.vocabulary)
            word_counts = np.bincount(words.codes).astype(float)
            window_counts = np.bincount(
                windows.codes, word_counts.take(parent_indices(windows.sizes))
            )
            for window_ids, hashes in _hash_ngrams(windows):
                ngrams, codes = _dictionary_encode(hashes)
                counts = np.bincount(codes, window_counts[window_ids]).astype(np.int64)
                yield {
                    "lang": pa.repeat(language.as_py(), len(ngrams)),
                    "ngram": ngrams.view(np.int64),
                    "n": counts,
                }


def _set_bits(slots: np.ndarray, members: DataFrame) -> None:
    """Populate `slots` in place. Spark aggregates the bits into 64-bit words, so the filter size bounds the collect."""
    num_slots, slot_bytes = slots.shape

    def compute_bit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for positions in _bloom_positions(
                batch["ngram"].to_numpy().view(np.uint64), num_slots
            ):
                yield {"bit": positions * slot_bytes * 8 + batch["language"].to_numpy()}

    by_word = map_batches(members, compute_bit_positions, "bit long").groupBy(
        F.expr("bit div 64").alias("word")
    )
    words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    slots.ravel().view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()


def _predict(
    shared: Broadcast, false_positives: np.ndarray, texts: pa.Array
) -> Columns:
    filters: LanguageFilters = shared.value
    if not filters.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = split_terms(texts, NOT_A_LETTER)
    windows = _Windows.of(words.vocabulary)
    masks_by_length = [
        (window_ids, filters.masks(hashes))
        for window_ids, hashes in _hash_ngrams(windows)
    ]
    window_ids, masks = map(np.concatenate, zip(*masks_by_length))

    def count_per_text(selected_ids: np.ndarray) -> np.ndarray:
        window_counts = np.bincount(selected_ids, minlength=windows.spellings.shape[1])
        return sum_lists(windows.per_word(window_counts).take(words.codes), words.sizes)

    ngram_counts = np.maximum(count_per_text(window_ids), 1)
    shares = np.empty((len(filters.languages), len(texts)))
    for lang_idx, fp_rate in enumerate(false_positives):
        hits = count_per_text(window_ids.compress(_get_bit(masks, lang_idx)))
        shares[lang_idx] = (hits / ngram_counts - fp_rate) / max(1 - fp_rate, 1e-9)

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return {
        "lang_pred": pc.if_else(
            has_letter,
            pa.array(filters.languages).take(shares.argmax(axis=0)),
            UNDETERMINED,
        ),
        "score": np.where(has_letter, shares.max(axis=0).clip(0, 1), 0),
    }
