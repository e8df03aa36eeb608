import math
from collections import Counter

import numpy as np
import pytest
import regex

from tallyhouse.llm import jobs, search
from tallyhouse.llm.search import SCORE_UNIT, SearchIndex
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, create_df

QUERY_SCHEMA = "query_id long, text string"


def exhaustive_search(
    rows: list[tuple], queries: list[tuple], k: int, k1: float = 1.2, b: float = 0.75
) -> list[tuple]:
    def count_terms(text):
        return Counter(
            regex.findall(
                r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
            )
        )

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in docs) / max(len(docs), 1)

    def compute_bm25_weights(term_freqs):
        norm = k1 * (1 - b + b * term_freqs.total() / mean_length)
        idf = {
            term: math.log(
                1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in term_freqs
        }
        return {
            term: round(idf[term] * tf * (k1 + 1) / (tf + norm) / SCORE_UNIT)
            * SCORE_UNIT
            for term, tf in term_freqs.items()
        }

    doc_weights = [
        (doc_id, compute_bm25_weights(term_freqs)) for doc_id, term_freqs in docs
    ]
    hits = []
    for query_id, query_terms in (
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        ranked_docs = sorted(
            (
                -sum(query_terms[t] * weights[t] for t in query_terms.keys() & weights),
                doc_id,
            )
            for doc_id, weights in doc_weights
        )
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked_docs[:k], 1)
            if neg_score
        ]
    return hits


@pytest.mark.parametrize(("k", "pass_entries"), [(1, 10**6), (7, 50)])
def test_hits_match_exhaustive_search(spark, any_corpus_size, k, pass_entries):
    tied_rows = [(doc_id, "the very same words") for doc_id in range(1000, 1100)]
    rows = (
        [(doc_id, generate_text(doc_id, 5 + doc_id % 90)) for doc_id in range(100, 800)]
        + tied_rows
        + make_edge_case_rows()
    )
    queries = [
        *make_edge_case_rows(),
        *rows[::60],
        (1, "same"),
        (2, "KA, ka lo!"),
        (3, "nowhere"),
    ]
    index = SearchIndex.build(documents(spark, rows))
    hits = index.search(
        create_df(spark, QUERY_SCHEMA, *queries).repartition(3), k, pass_entries
    )
    assert_same_rows(hits.collect(), exhaustive_search(rows, queries, k))


def test_skips_blocks_below_score_threshold(spark):
    rows = [
        (doc_id, "common filler " + "needle" * (doc_id % 200 == 0))
        for doc_id in range(4000)
    ]
    shards = [
        search._Shard(row.shard)
        for row in SearchIndex.build(documents(spark, rows)).shards.collect()
    ]
    shard = max(shards, key=lambda candidate: len(candidate.terms))
    scored = list(
        shard.candidates(np.zeros(3, int), np.arange(3), np.ones(3), np.zeros((1, 1)))
    )
    assert 0 < len(scored) < shard.blocks / 4


def test_empty_corpus_or_query_set_returns_no_hits(spark):
    queries_df = create_df(spark, QUERY_SCHEMA, (1, "word"))
    empty_queries_df = create_df(spark, QUERY_SCHEMA)
    assert SearchIndex.build(documents(spark, [])).search(queries_df).isEmpty()
    assert SearchIndex.build(documents(spark, [(1, None)])).search(queries_df).isEmpty()
    assert (
        SearchIndex.build(documents(spark, [(1, "word")]))
        .search(empty_queries_df)
        .isEmpty()
    )


def test_job_matches_exhaustive_search(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = exhaustive_search(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert_same_rows(jobs.most_similar_documents(spark, corpus_dir).collect(), expected)
