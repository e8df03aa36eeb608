"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning (Ding and Suel, 2011).

    score(q, d) = sum over the terms t of q, repeats included, of
                  ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))

N, df and the mean length are corpus-wide statistics, so merging the per-shard top k gives the exact global top k.
Posting weights are integer multiples of `SCORE_UNIT`, so sums are order-independent and identical texts tie.

WAND scores a document only if the upper bounds of its terms reach the query's threshold, the k-th best score so far.
Instead of using one cursor per term, a group of queries scans a shard together, one block of documents at a time.
A long posting list is bounded by its block maximum. A short list rarely has two postings in a block, so its exact
weights serve as bounds. A query skips every block without a pivot (a document whose upper bound reaches the
threshold). Thresholds are updated after each block and carry over to the task's next shard.

Terms are lowercased runs of letters and digits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    find_sorted_indices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    slice_by_size,
    take_or_default,
)
from tallyhouse.llm.blocks import Block, Corpus
from tallyhouse.llm.parcels import pack, unpack, unpack_all
from tallyhouse.llm.runtime import (
    Columns,
    map_batches,
    materialize_rows,
    text_batches,
    sanitized_text,
)
from tallyhouse.llm.words import split_terms, term_counts
from tallyhouse.sources.scratch import create_scratch_dir, temporary

SCORE_UNIT = 2.0**-24
BLOCK_DOCUMENTS = 32
# A posting list is long if it averages at least one posting per block. The longest are made dense for random access.
MAX_LONG_LISTS = 1024
# Element limits for a task's working arrays: the long lists, the scores of a query group, and the postings per step.
LONG_LIST_CELLS = 1 << 22
GROUP_CELLS = 1 << 20
STEP_POSTINGS = 1 << 18
# Approximate limit on the total number of query terms and hits in one pass over the index.
PASS_ENTRIES = 2_000_000
MERGE_BUCKETS = 256

HIT_COLUMNS = "query long, query_id long, hits array<struct<cost: long, doc_id: long>>"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one row per shard, holding its documents, sorted terms and BM25-weighted posting lists."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, k1: float = 1.2, b: float = 0.75) -> "SearchIndex":
        """Index every row with a non-null `doc_id`. Duplicate rows are counted and indexed separately.

        A null or empty text counts as a document but never matches. Other columns are ignored. To reuse the index
        in another application, write its `shards` as Parquet and pass them back to the constructor.
        """
        output_dir = create_scratch_dir(docs.sparkSession, "index")
        with temporary():
            corpus = Corpus.of(
                docs.where("doc_id IS NOT NULL"),
                F.col("doc_id").cast("long"),
                split_terms,
            )
            frequencies, _ = corpus.count(_document_frequencies, corpus.shards())
            bm25 = _Bm25(
                k1, b, corpus.documents, max(corpus.words, 1) / max(corpus.documents, 1)
            )
            return cls(
                materialize_rows(
                    corpus.map(
                        partial(_build_inverted_index, bm25),
                        "shard binary",
                        frequencies,
                    ),
                    output_dir,
                )
            )

    def search(
        self, queries: DataFrame, k: int = 10, pass_entries: int = PASS_ENTRIES
    ) -> DataFrame:
        """Return the top `k` documents for each row of `queries` (`query_id`, `text`): query_id, rank, doc_id, score.

        Ranks start at 1, and ties go to the smaller id. Only documents containing a query term match, so a null or
        empty query has no hits. Each query row gets its own hits, even with a null or duplicate id.

        The index is never shuffled. Queries are broadcast in as many size-bounded passes as needed.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        output_dir = create_scratch_dir(spark, "hits")
        query_texts = queries.select(
            F.col("query_id").cast("long"), sanitized_text().alias("text")
        )
        with temporary():
            batches = materialize_rows(
                map_batches(
                    query_texts,
                    partial(_pack_queries, k),
                    "entries long, queries binary",
                )
            )
            for packed_queries in _group_into_passes(
                batches.toLocalIterator(), pass_entries
            ):
                broadcast_queries = spark.sparkContext.broadcast(packed_queries)
                shards = self.shards if packed_queries else self.shards.limit(0)
                hits = materialize_rows(
                    _merge_hits(
                        map_batches(
                            shards,
                            partial(_search_shards, broadcast_queries, k),
                            HIT_COLUMNS,
                        ),
                        k,
                    ),
                    output_dir,
                )
                broadcast_queries.destroy()
        return hits


@dataclass(frozen=True)
class _Bm25:
    k1: float
    b: float
    documents: int
    mean_length: float

    def units(
        self, term_freqs: np.ndarray, doc_lengths: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        idf = np.log1p((self.documents + 0.5 - frequencies) / (frequencies + 0.5))
        saturation = (
            term_freqs
            * (self.k1 + 1)
            / (
                term_freqs
                + self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
            )
        )
        return np.maximum(np.rint(idf * saturation / SCORE_UNIT), 1).astype(np.int64)


def _build_postings(
    block: Block,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted terms, and the document index, term index and term frequency of each posting."""
    terms, term_idx = np.unique(block.hashes, return_inverse=True)
    return terms, *term_counts(term_idx[block.codes], block.sizes)


def _document_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
    terms, _, term_idx, _ = _build_postings(block)
    return terms, np.bincount(term_idx, minlength=len(terms))


def _build_inverted_index(
    bm25: _Bm25, block: Block, frequencies: np.ndarray
) -> Columns:
    terms, doc_idx, term_idx, term_freqs = _build_postings(block)
    weights = bm25.units(term_freqs, block.sizes[doc_idx], frequencies[term_idx])
    # Bounds are tighter when a block's documents are similar, so reorder them by most frequent term and by length.
    terms_per_doc = np.bincount(doc_idx, minlength=len(block.sizes))
    top_terms = (
        reduce_lists(np.maximum, term_freqs << 32 | term_idx, terms_per_doc)
        & 0xFFFFFFFF
    )
    doc_order = np.lexsort((-block.sizes, top_terms))
    doc_idx = np.argsort(doc_order)[doc_idx]
    posting_order = np.argsort(term_idx << 32 | doc_idx)
    posting_lists = (
        np.bincount(term_idx, minlength=len(terms)),
        doc_idx[posting_order].astype(np.int32),
        weights[posting_order],
    )
    return {"shard": [pack(block.ids.to_numpy()[doc_order], terms, *posting_lists)]}


class _Shard:
    """An unpacked shard. Long posting lists are stored as dense (block, list, document) weights with block maxima."""

    def __init__(self, packed: pa.BinaryScalar):
        self.ids, self.terms, self.sizes, self.documents, weights = unpack(packed)
        self.weights, self.starts = weights.astype(float), sizes_to_offsets(self.sizes)
        self.blocks = -(-len(self.ids) // BLOCK_DOCUMENTS)
        self.width = self.blocks * BLOCK_DOCUMENTS

        long_terms = np.flatnonzero(self.sizes >= self.blocks)
        long_terms = long_terms[np.argsort(-self.sizes[long_terms])][
            : min(MAX_LONG_LISTS, LONG_LIST_CELLS // self.width)
        ]
        self.long_list = np.full(len(self.terms), -1)
        self.long_list[long_terms] = np.arange(len(long_terms))
        postings = concat_ranges(self.starts[long_terms], self.sizes[long_terms])
        block, slot = np.divmod(self.documents[postings], BLOCK_DOCUMENTS)
        self.long_weights = np.zeros((self.blocks, len(long_terms), BLOCK_DOCUMENTS))
        self.long_weights[block, parent_indices(self.sizes[long_terms]), slot] = (
            self.weights[postings]
        )
        self.block_maxima = self.long_weights.max(axis=2)

    def candidates(
        self,
        query_idx: np.ndarray,
        term_idx: np.ndarray,
        term_freqs: np.ndarray,
        top_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each scored block, yield the query index, document id and score of hits that reach the query's threshold.

        The first three arguments list the terms of a group of queries. `top_scores` holds each query's current top k
        scores, with the minimum first, and is updated in place.
        """
        is_long = self.long_list[term_idx] >= 0
        long_term_freqs = np.zeros((len(top_scores), self.block_maxima.shape[1]))
        long_term_freqs[query_idx[is_long], self.long_list[term_idx[is_long]]] = (
            term_freqs[is_long]
        )
        short_scores = self._sum_lists(
            len(top_scores),
            query_idx[~is_long],
            term_idx[~is_long],
            term_freqs[~is_long],
        )
        short_maxima = short_scores.max(axis=2)
        upper_bounds = short_maxima + long_term_freqs @ self.block_maxima.T
        # Scores from the short lists alone are lower bounds, so use them to seed the thresholds.
        initial_thresholds = np.maximum(
            _top_k_scores(top_scores, short_maxima)[:, 0], 1
        )

        for block in range(self.blocks):
            active = np.flatnonzero(
                upper_bounds[:, block]
                >= np.maximum(initial_thresholds, top_scores[:, 0])
            )
            if len(active):
                scores = (
                    short_scores[active, block]
                    + long_term_freqs[active] @ self.long_weights[block]
                )
                top_scores[active] = _top_k_scores(top_scores[active], scores)
                row, slot = np.nonzero(
                    scores
                    >= np.maximum(initial_thresholds[active], top_scores[active, 0])[
                        :, None
                    ]
                )
                yield active[row], self.ids[block * BLOCK_DOCUMENTS + slot], scores[
                    row, slot
                ]

    def _sum_lists(
        self,
        queries: int,
        query_idx: np.ndarray,
        term_idx: np.ndarray,
        term_freqs: np.ndarray,
    ) -> np.ndarray:
        scores = np.zeros(queries * self.width)
        for chunk in slice_by_size(self.sizes[term_idx], STEP_POSTINGS):
            sizes = self.sizes[term_idx[chunk]]
            postings = concat_ranges(self.starts[term_idx[chunk]], sizes)
            flat_idx = (
                np.repeat(query_idx[chunk] * self.width, sizes)
                + self.documents[postings]
            )
            np.add.at(
                scores,
                flat_idx,
                np.repeat(term_freqs[chunk], sizes) * self.weights[postings],
            )
        return scores.reshape(queries, self.blocks, BLOCK_DOCUMENTS)


def _top_k_scores(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the k largest values per row across `top_scores` and `scores`, with the minimum first."""
    return np.partition(np.hstack([top_scores, scores]), scores.shape[1], axis=1)[
        :, scores.shape[1] :
    ]


def _pack_queries(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in text_batches(batches):
        words = split_terms(batch["text"])
        query_ids = batch["query_id"]
        query_idx, codes, term_freqs = term_counts(words.codes, words.sizes)
        ids_and_null_mask = query_ids.fill_null(
            0
        ).to_numpy(), query_ids.is_null().to_numpy(zero_copy_only=False)
        packed = pack(
            *ids_and_null_mask,
            np.bincount(query_idx, minlength=len(query_ids)),
            words.hashes()[codes],
            term_freqs,
        )
        yield {"entries": [len(codes) + k * len(query_ids)], "queries": [packed]}


def _group_into_passes(
    batches: Iterable[tuple[int, bytes]], max_entries: int
) -> Iterator[list[bytes]]:
    buffer, buffered_entries = [], 0
    for entries, packed in batches:
        if buffer and buffered_entries + entries > max_entries:
            yield buffer
            buffer, buffered_entries = [], 0
        buffer.append(bytes(packed))
        buffered_entries += entries
    yield buffer


def _search_shards(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each query's top hits across one task's shards. A hit's cost is its negated score, so lower is better."""
    if not queries.value:
        return
    query_ids, null_mask, sizes, hashes, term_freqs = unpack_all(queries.value)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    query_idx = parent_indices(sizes)
    offsets = sizes_to_offsets(sizes)
    term_freqs = term_freqs.astype(float)
    top_scores = np.zeros((len(query_ids), k))
    hits = np.empty((3, 0), np.int64)

    for shard in (_Shard(packed) for batch in batches for packed in batch["shard"]):
        term_idx = take_or_default(find_sorted_indices(shard.terms, vocabulary), codes)
        partial_hits = [hits]
        for group in slice_by_size(
            np.full(len(query_ids), max(shard.width, MAX_LONG_LISTS)), GROUP_CELLS
        ):
            matched = offsets[group.start] + np.flatnonzero(
                term_idx[offsets[group.start] : offsets[group.stop]] >= 0
            )
            candidates = shard.candidates(
                query_idx[matched] - group.start,
                term_idx[matched],
                term_freqs[matched],
                top_scores[group],
            )
            block_hits = [
                np.stack([doc_id, -score.astype(np.int64), group.start + row])
                for row, doc_id, score in candidates
            ]
            partial_hits.append(_top_k_hits([hits[:, :0], *block_hits], k))
        hits = _top_k_hits(partial_hits, k)

    matched_queries, hit_counts = np.unique(hits[2], return_counts=True)
    hit_structs = pa.StructArray.from_arrays([hits[1], hits[0]], ["cost", "doc_id"])
    hit_lists = pa.ListArray.from_arrays(sizes_to_offsets(hit_counts), hit_structs)
    yield {
        "query": matched_queries,
        "query_id": pa.array(
            query_ids[matched_queries], mask=null_mask[matched_queries]
        ),
        "hits": hit_lists,
    }


def _top_k_hits(partial_hits: list[np.ndarray], k: int) -> np.ndarray:
    """Merge hit arrays with three rows (id, cost, query) and return the top `k` per query, in rank order."""
    hits = np.hstack(partial_hits)
    hits = hits[:, np.lexsort(hits)]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[2], hits[2]) < k]


def _merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task hit lists with a salted two-stage aggregation, so that no group holds a list from every task."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    salt = F.pmod(F.xxhash64(F.col("hits")[0]), F.lit(MERGE_BUCKETS))
    merged = (
        hits.groupBy("query", "query_id", salt)
        .agg(top_k)
        .groupBy("query", "query_id")
        .agg(top_k)
    )
    ranked = merged.select("query_id", F.posexplode("hits").alias("place", "hit"))
    score = (-F.col("hit.cost") * SCORE_UNIT).alias("score")
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.doc_id", score
    )
