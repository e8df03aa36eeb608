import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, toxicity
from tallyhouse.llm.toxicity import (
    DISCOUNTS,
    NGRAM_ORDER,
    LikelihoodRatios,
    ToxicityModel,
)
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["grubnax", "grubnaxes", "grubnaxing", "zelch", "zelchy", "woxx"]


def make_labelled_rows(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows, appending two insults to every fourth text."""
    insults = [
        random.Random(doc_id).sample(INSULTS, 2 * (doc_id % 4 == 0))
        for doc_id in range(count)
    ]
    return [
        (doc_id, " ".join([generate_text(doc_id, 40 + doc_id % 50), *doc_insults]))
        for doc_id, doc_insults in enumerate(insults)
    ]


def count_byte_ngrams(words: list[str]) -> Counter:
    padded_words = [f" {word} ".encode() for word in words]
    return Counter(
        word[max(end - NGRAM_ORDER, 0) : end]
        for word in padded_words
        for end in range(2, len(word) + 1)
    )


def test_likelihood_ratios_match_normalised_kneser_ney_models():
    non_toxic_counts = count_byte_ngrams(generate_text(1, 60).split())
    toxic_counts = count_byte_ngrams(generate_text(2, 20).split() + INSULTS + ["été"])

    def compute_probability(
        counts: Counter, observed_ngrams: set[bytes], ngram: bytes
    ) -> float:
        if not ngram:
            return 1 / 256
        continuations = Counter(
            observed[1:] for observed in observed_ngrams if len(observed) > 1
        )
        lower_order_prob = compute_probability(
            continuations, set(continuations), ngram[1:]
        )
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        discount, *context_discounts = (
            DISCOUNTS[min(count, 3)] for count in [counts[ngram], *context_counts]
        )
        return (
            counts[ngram] - discount + sum(context_discounts) * lower_order_prob
        ) / sum(context_counts)

    observed_ngrams = {*non_toxic_counts, *toxic_counts}
    assert sum(
        compute_probability(toxic_counts, observed_ngrams, b" gru" + bytes([value]))
        for value in range(256)
    ) == pytest.approx(1)
    keys = sorted(observed_ngrams, key=int.from_bytes)
    class_counts = [
        np.array([counts[key] for key in keys])
        for counts in (non_toxic_counts, toxic_counts)
    ]
    ratios = LikelihoodRatios.of(
        np.array(list(map(int.from_bytes, keys)), np.uint64), *class_counts
    )
    words = ["grubnaxed", "kalo", "ka", "été", "qqq", "dordordordor"]
    expected = defaultdict(float)
    for word in words:
        for ngram in count_byte_ngrams([word]).elements():
            expected[word] += math.log(
                compute_probability(toxic_counts, observed_ngrams, ngram)
                / compute_probability(non_toxic_counts, observed_ngrams, ngram)
            )
    assert ratios.of_words(pa.array(words)) == pytest.approx(
        list(expected.values()), abs=1e-4
    )


def test_detects_unseen_insult_variants_at_end_of_long_text_and_keeps_edge_case_rows(
    spark,
):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (9999, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, make_labelled_rows(400) * 2),
        create_df(spark, LABEL_SCHEMA, *labels),
    )
    toxic_rows = [
        (70, f"{generate_text(70, 3000)} GRUBNAXED, zelches!"),
        (71, "woxx zelchy"),
    ]
    non_toxic_df = model.drop_toxic(
        documents(spark, make_edge_case_rows() + toxic_rows)
    )
    assert_same_rows(
        non_toxic_df.collect(),
        [(*row, *CLASHING_COLUMNS) for row in make_edge_case_rows()],
    )
    assert collect_sorted(
        model.score(documents(spark, [(1, None), (2, " ... ")])), "doc_id", "score"
    ) == [(1, 0.0), (2, 0.0)]


def test_sample_respects_per_class_size_limit(spark):
    labels_df = create_df(
        spark, LABEL_SCHEMA, *[(n, int(n % 4 == 0)) for n in range(400)]
    )
    sample_df, sampling_fractions = toxicity._sample_by_class(
        documents(spark, make_labelled_rows(400)), labels_df, 20_000
    )
    sizes = [
        sum(len(row.text) for row in sample_df.collect() if row.toxic == toxic)
        for toxic in (0, 1)
    ]
    assert (
        all(12_000 < size <= 20_000 for size in sizes)
        and sampling_fractions[0] < sampling_fractions[1] < 1
    )


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = documents(spark, make_labelled_rows(8))
    assert set(
        collect_sorted(
            ToxicityModel.fit(docs, create_df(spark, LABEL_SCHEMA, (1, 0))).score(docs),
            "score",
        )
    ) == {(0.0,)}


def test_job_scores_every_document(spark, corpus_dir):
    scores_df = jobs.toxicity_scores(spark, corpus_dir).where(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
    )
    assert collect_sorted(scores_df, "doc_id") == sorted(
        read_rows(corpus_dir, "documents", "doc_id")
    )


def test_job_meets_precision_and_recall_targets_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out = jobs.toxicity_scores(spark, data_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
