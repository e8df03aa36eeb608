from collections import Counter
from functools import reduce
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex

from tallyhouse.llm import jobs
from tallyhouse.llm.arrays import extend_hash, mix64
from tallyhouse.llm.language_id import LanguageFilters, _count_ngrams, _predict
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, create_df, collect_sorted

TRAINING_SCHEMA = "text string, lang string"


def generate_syllables(seed: int, count: int = 12) -> list[str]:
    letters = np.random.default_rng(seed).choice(
        list("abcdefghijklmnopqrstuvwxyzäéñжш"), (count, 2)
    )
    return ["".join(pair) for pair in letters]


def reference_ngram_hashes(text: str | None) -> np.ndarray:
    """Hash each character n-gram in the text individually."""
    words = [
        f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    ngrams = [
        word[start : start + size]
        for word in words
        for size in range(1, 6)
        for start in range(len(word) - size + 1)
    ]
    hashes = [
        reduce(extend_hash, map(ord, ngram), np.zeros(1, np.uint64))[0]
        for ngram in ngrams
        if ngram != " "
    ]
    return np.array(hashes, np.uint64)


def test_distinguishes_languages_when_bitmask_exceeds_one_byte(spark):
    train_rows = [
        (generate_text(0, 800, generate_syllables(i)), f"l{i}") for i in range(11)
    ]
    train_rows += [("stray", None), (None, "x")]
    filters = LanguageFilters.fit(
        create_df(spark, TRAINING_SCHEMA, *train_rows), slot_bits=16
    )
    test_df = documents(
        spark,
        [(i, generate_text(1, 8, generate_syllables(i)).upper()) for i in range(11)],
    )
    assert collect_sorted(filters.predict(test_df), "doc_id", "lang_pred") == [
        (i, f"l{i}") for i in range(11)
    ]


def test_predict_corrects_for_false_positives_in_saturated_filter(spark):
    train_rows = [
        (generate_text(0, 2500, generate_syllables(1, 90)), "crowded"),
        (generate_text(0, 25, generate_syllables(2)), "sparse"),
    ]
    filters = LanguageFilters.fit(
        create_df(spark, TRAINING_SCHEMA, *train_rows), slot_bits=14
    )
    false_positives = np.unpackbits(
        filters.masks(mix64(np.arange(50_000))), axis=1, bitorder="little"
    )[:, :2]
    assert false_positives.mean(axis=0) == pytest.approx(
        filters.false_positive_rates(), abs=0.01
    )

    row = filters.predict(
        documents(spark, [(1, generate_text(1, 400, generate_syllables(2)))])
    ).first()
    assert (
        row.lang_pred == "sparse" and row.score < filters.false_positive_rates().max()
    )


@pytest.mark.parametrize(
    "training",
    [[], [(generate_text(0, 300), "xx")]],
    ids=["nothing learnt", "one language"],
)
def test_edge_case_rows_get_trained_language_only_if_they_contain_letters(
    spark, training
):
    rows = make_edge_case_rows() + [(60, "12 345 ... \u0301")]
    predictions_df = LanguageFilters.fit(
        create_df(spark, TRAINING_SCHEMA, *training)
    ).predict(documents(spark, rows))
    expected = [
        (doc_id, "xx" if training and any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted(predictions_df, "doc_id", "lang_pred"), expected)
    assert predictions_df.where("NOT score BETWEEN 0 AND 1").isEmpty()


@pytest.mark.parametrize(
    "letters", ["ab", "aÿ", "aжш", "a漢字", "a漢\U00020000\U0002a6d6"]
)
def test_ngram_counts_and_scores_match_reference_across_scripts(spark, letters):
    text = generate_text(0, 60, [*letters, letters * 2])
    rows = [
        ("y", text),
        ("x", generate_text(1, 30, list(letters))),
        ("y", text),
        ("x", "A, a-b\x00b"),
        ("z", "12"),
        ("x", ""),
    ]
    ngram_counts = Counter()
    for batch in _count_ngrams(
        iter([pa.record_batch(list(zip(*rows)), ["lang", "text"])])
    ):
        ngram_counts.update(
            dict(
                zip(
                    zip(batch["lang"].to_pylist(), batch["ngram"].view(np.uint64)),
                    batch["n"],
                )
            )
        )
    assert ngram_counts == Counter(
        (language, ngram)
        for language, text in rows
        for ngram in reference_ngram_hashes(text)
    )

    filters = LanguageFilters.fit(
        create_df(spark, "lang string, text string", *rows, (None, text), ("x", None)),
        12,
    )
    false_positive_rates = filters.false_positive_rates()

    def reference_predict(text: str | None) -> tuple[str, float]:
        if not len(ngrams := reference_ngram_hashes(text)):
            return "und", 0.0
        hits = np.unpackbits(
            filters.masks(ngrams),
            axis=1,
            count=len(false_positive_rates),
            bitorder="little",
        )
        scores = (hits.mean(axis=0) - false_positive_rates) / (1 - false_positive_rates)
        return filters.languages[scores.argmax()], float(scores.max().clip(0, 1))

    docs = [
        *enumerate(text for _, text in rows),
        (0, generate_text(2, 20, list(letters))),
        (None, None),
    ]
    predictions = collect_sorted(
        filters.predict(documents(spark, docs)), "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        predictions, [(doc_id, *reference_predict(text)) for doc_id, text in docs]
    )


def test_predict_deduplicates_ngram_lookups_across_words(monkeypatch):
    probed_ngrams = []
    original_masks = LanguageFilters.masks
    monkeypatch.setattr(
        LanguageFilters,
        "masks",
        lambda self, ngrams: probed_ngrams.extend(ngrams)
        or original_masks(self, ngrams),
    )
    words = list(map("".join, product("ab", repeat=10)))
    fake_broadcast = SimpleNamespace(
        value=LanguageFilters(["x"], np.zeros((16, 1), np.uint8))
    )
    _predict(fake_broadcast, np.zeros(1), pa.array([" ".join(words)]))
    assert 0 < len(probed_ngrams) < len(words)


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, sample_dir):
    true_labels = dict(read_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = jobs.predicted_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    if corpus_dir == sample_dir:
        assert (
            np.mean(
                [
                    row.lang_pred == true_labels[row.doc_id]
                    for row in predictions
                    if row.held_out
                ]
            )
            >= 0.98
        )
