"""The rows of the incidence matrix of documents by shingles, reduced to what could take part in a link."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    extend_hash,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sum_lists,
    take_or_default,
)
from tallyhouse.llm.blocks import Block, Corpus
from tallyhouse.llm.runtime import Columns, materialize_rows, sanitized_text
from tallyhouse.llm.words import split_words, term_counts
from tallyhouse.sources.scratch import create_scratch_dir, temporary

# A row takes the room of at least this many shingles, so a tile is bounded in rows and in shingles.
ROW_SHINGLES = 512

SET_KEY = ["set_sum", "set_check"]
SET_COLUMNS = """
    document struct<unnamed: boolean, doc_id: long, text_hash: long>, n_shingles long, set_sum long, set_check long,
    shared array<long>, n_shared long, n_rare int, widest_rare long"""


@dataclass(frozen=True)
class LinkRule:
    """The threshold as a fraction, so that pairs right at it are decided in whole numbers."""

    threshold: Fraction
    shingle_words: int
    tile_room: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int, tile_rows: int) -> "LinkRule":
        if not 0 < threshold <= 1 or shingle_words < 1 or tile_rows < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and shingles and tiles cannot be empty"
            )
        return cls(
            Fraction(threshold).limit_denominator(10**6),
            shingle_words,
            tile_rows * ROW_SHINGLES,
        )

    def reached(self, part, whole):
        """Whether `part` is at least the threshold's share of `whole`; for arrays and for columns."""
        return part * self.threshold.denominator >= whole * self.threshold.numerator

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def document_key() -> Column:
    """Tells rows apart even without an id or with a repeated one, and orders them by id with null last."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(sanitized_text())
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def shingle_sets(docs: DataFrame, rule: LinkRule, merges_alike: bool) -> DataFrame:
    """A row of `SET_COLUMNS` for each document. If it `merges_alike`, `SET_KEY` ignores shingles of no other."""
    folder = create_scratch_dir(docs.sparkSession, "shingle-sets")

    def document_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, columns = _build_incidence_matrix(block, rule.shingle_words)
        return shingles, np.bincount(columns)

    with temporary():
        corpus = Corpus.of(docs, document_key(), split_words)
        frequencies, _ = corpus.count(document_counts, corpus.shards())
        return materialize_rows(
            corpus.map(
                partial(_compute_set_signatures, rule, merges_alike),
                SET_COLUMNS,
                frequencies,
            ),
            folder,
        )


def _build_incidence_matrix(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's sorted distinct shingles, and the row and column of each entry of its matrix."""
    words = block.hashes[block.codes]
    counts = np.where(
        block.sizes > 0, np.maximum(block.sizes - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(sizes_to_offsets(block.sizes)[:-1], counts)
    lengths = np.repeat(block.sizes, counts)
    hashes = words[starts]
    for step in range(1, shingle_words):
        hashes = np.where(
            step < lengths,
            extend_hash(hashes, words.take(starts + step, mode="clip")),
            hashes,
        )
    shingles, places = np.unique(hashes, return_inverse=True)
    return shingles, *term_counts(places, counts)[:2]


def _compute_set_signatures(
    rule: LinkRule, merges_alike: bool, block: Block, frequencies: np.ndarray
) -> Columns:
    """Size and fingerprint of each set and, if it could link, its shared shingles from the rarest on.

    A partner must have one of the first `n_rare` of those, and `widest_rare` documents have the last of them.
    """
    shingles, rows, columns = _build_incidence_matrix(block, rule.shingle_words)
    is_shared = frequencies[columns] > 1
    sizes = np.bincount(rows, minlength=len(block.sizes))
    n_shared = sum_lists(is_shared, sizes)
    n_rare = np.where(
        sizes > 0, np.maximum(n_shared - rule.least_overlap(sizes) + 1, 0), 0
    )

    wanted = is_shared & (n_rare > 0)[rows]
    kept = columns[wanted][np.lexsort((frequencies[columns[wanted]], rows[wanted]))]
    offsets = sizes_to_offsets(np.where(n_rare > 0, n_shared, 0))
    telling = np.where(is_shared | (not merges_alike), shingles[columns], np.uint64(1))
    return {
        "document": block.ids,
        "n_shingles": sizes,
        "set_sum": sum_lists(telling, sizes).view(np.int64),
        "set_check": sum_lists(mix64(telling), sizes).view(np.int64),
        "shared": pa.ListArray.from_arrays(offsets, shingles[kept].view(np.int64)),
        "n_shared": n_shared,
        "n_rare": n_rare,
        "widest_rare": take_or_default(
            frequencies[kept], np.where(n_rare > 0, offsets[:-1] + n_rare - 1, -1)
        ),
    }


def deduplicate_sets(sets: DataFrame) -> DataFrame:
    """One row for each set that could link or has copies. Copies are merged before the shuffle."""
    alike = [
        F.first(name).alias(name)
        for name in ("n_shingles", "shared", "n_shared", "n_rare", "widest_rare")
    ]
    by_set = sets.where("n_rare > 0").groupBy(*SET_KEY)
    return materialize_rows(
        by_set.agg(
            F.min("document").alias("first"), F.count("*").alias("copies"), *alike
        )
    )
