import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.katz import (
    FALLBACK_DISCOUNT,
    MAX_DISCOUNTED_COUNT,
    RESERVED_MASS,
    Discounts,
    KatzModel,
)
from tests.llm.support import (
    assert_columns_match_sql,
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted


def build_reference_scorer(texts: list[str | None], order: int):
    """Return a scoring function that implements recursive Katz backoff with dictionaries."""

    def tokenize_with_boundaries(text):
        return ("the start", *reference_tokenize(text), "the end")

    lengths = range(1, order + 1)
    counts = Counter(
        tokens[i : i + n]
        for tokens in map(tokenize_with_boundaries, texts)
        for n in lengths
        for i in range(len(tokens) - n + 1)
    )
    del counts[("the start",)]
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    next_word_counts = defaultdict(dict)
    for ngram, count in counts.items():
        next_word_counts[ngram[:-1]][ngram[-1]] = count
    context_totals = {
        context: sum(word_counts.values())
        for context, word_counts in next_word_counts.items()
    }

    def discounted_count(n, count):
        if count > MAX_DISCOUNTED_COUNT:
            return count - RESERVED_MASS
        cutoff_correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * counts_of_counts[n, MAX_DISCOUNTED_COUNT + 1]
            / counts_of_counts[n, 1]
            if counts_of_counts[n, 1]
            else 1
        )
        good_turing = (
            (count + 1) * counts_of_counts[n, count + 1] / counts_of_counts[n, count]
        )
        ratio = (
            (good_turing / count - cutoff_correction) / (1 - cutoff_correction)
            if cutoff_correction < 1
            else 0
        )
        return count * ratio if 0 < ratio < 1 else count - FALLBACK_DISCOUNT

    @cache
    def backoff_weight(context):
        remaining_mass = 1 - sum(
            probability(context, word) for word in next_word_counts[context]
        )
        return (
            remaining_mass
            / (
                1
                - sum(
                    probability(context[1:], word) for word in next_word_counts[context]
                )
            )
            if context
            else remaining_mass
        )

    def probability(context, word):
        if word in next_word_counts[context]:
            return (
                discounted_count(len(context) + 1, next_word_counts[context][word])
                / context_totals[context]
            )
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    def score(text):
        tokens = tokenize_with_boundaries(text)
        return sum(
            math.log10(probability(tokens[max(i - order + 1, 0) : i], tokens[i]))
            for i in range(1, len(tokens))
        )

    return score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_implementation(spark, any_corpus_size, order):
    train_rows = [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 140)
    ] + make_edge_case_rows()[::2]
    test_rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 50)) for doc_id in range(135, 145)
    ]
    model = KatzModel.fit(documents(spark, train_rows).repartition(5), order)
    reference_scorer = build_reference_scorer([text for _, text in train_rows], order)
    assert_same_rows(
        collect_sorted(
            model.score(documents(spark, test_rows)), "doc_id", "n_tokens", "score"
        ),
        [
            (doc_id, len(reference_tokenize(text)) + 1, reference_scorer(text))
            for doc_id, text in test_rows
        ],
    )


def test_text_probabilities_sum_to_one(spark, tmp_path):
    train_texts = [""] * 300 + ["a"] * 40 + ["a a"] * 2 + ["a a a"]
    KatzModel.fit(documents(spark, list(enumerate(train_texts))), order=3).save(
        str(tmp_path / "model")
    )
    # "?" represents the out-of-vocabulary token. Longer texts have negligible probability.
    texts = [" ".join("a?"[int(bit)] for bit in f"{i:b}"[1:]) for i in range(1, 2**11)]
    scores_df = KatzModel.load(spark, str(tmp_path / "model")).score(
        documents(spark, list(enumerate(texts)))
    )
    assert sum(10**row.score for row in scores_df.collect()) == pytest.approx(
        1, abs=1e-6
    )


def test_total_good_turing_discount_equals_singleton_count():
    counts_of_counts = [1000, 300, 140, 80, 50, 35, 200]
    discounts = Discounts([counts_of_counts], tokens=9000).freed(
        1, np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    )
    assert discounts @ counts_of_counts[:MAX_DISCOUNTED_COUNT] == pytest.approx(1000)


def test_model_fit_on_empty_input_treats_all_words_as_unknown(spark):
    scores_df = KatzModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "some words")])
    )
    assert collect_sorted(scores_df) == [(1, 3, 0, 0.0, 0.0)]


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, sample_dir
):
    scores_df = jobs.language_model_scores(spark, corpus_dir)
    assert_columns_match_sql(scores_df, "smoothed_word_scores", corpus_dir)
    if corpus_dir == sample_dir:
        assert (
            sum(
                row.score - row.base_score
                for row in scores_df.where("held_out").collect()
            )
            > 0
        )
