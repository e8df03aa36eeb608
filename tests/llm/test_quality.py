import random
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import (
    QUANTIZATION_LEVELS,
    RULES,
    QualityCutoffs,
    binomial_allowance,
)
from tallyhouse.llm.quality_signals import with_signals
from tests.llm.support import (
    CLASHING_COLUMNS,
    assert_columns_match_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    create_df,
    get_physical_plan,
    collect_sorted,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_signals_match_worked_example(spark):
    text = "a b c d e f\nSO SO loud! #é\n \na b c d e f\n \nb c d e"
    signals = with_signals(documents(spark, [(1, text)])).first().signals
    assert signals.asDict() == {
        "n_words": 20,
        "word_chars": 27,
        "n_symbols": 1,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 12,
        "n_stutters": 1,
        "n_exclamations": 1,
        "n_shouted": 2,
        "base_failed": True,
    }


def test_binomial_allowance_matches_exact_bound(spark):
    def compute_exact_bound(trials: int) -> int:
        tails = accumulate(
            comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1)
        )
        return sum(Fraction(tail, 20**trials) <= Fraction(1, 100) for tail in tails) - 1

    trials = [0, 1, 89, 90, 228, 229, 1000, 16_000]
    assert evaluate_column_function(
        spark, lambda n: binomial_allowance(n, 0.05, 0.01), "long", trials
    ) == list(map(compute_exact_bound, trials))


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(
    spark, any_size
):
    """Good documents have independent, uniform signals for each rule, so the true rate is known for any cutoffs."""
    rng = random.Random(0)
    spans = {"narrow": 200, "middle": 500, "wide": 900}
    numerators, denominators = (
        {names[position] for names in RULES.values()} for position in (0, 1)
    )
    rows, labels = [], []
    for stratum, span in spans.items():
        for is_good in [1] * 1500 + [0] * 3000:
            counts = [
                rng.randrange(0 if is_good else span // 2, span) for _ in numerators
            ] + [QUANTIZATION_LEVELS] * len(denominators)
            labels.append((len(rows), is_good))
            rows.append((len(rows), stratum, (*counts, False)))
    signal_fields = ", ".join(f"{name}: long" for name in [*numerators, *denominators])
    signals_df = create_df(
        spark,
        f"doc_id long, lang string, signals struct<{signal_fields}, base_failed: boolean>",
        *rows,
    )

    strata = QualityCutoffs.fit(
        signals_df, create_df(spark, LABEL_SCHEMA, *labels)
    ).strata.collect()
    assert {row.stratum for row in strata} == spans.keys()
    for row in strata:
        pass_rate = 1.0
        for cutoff in row.cutoffs.values():
            pass_rate *= cutoff / spans[row.stratum]
        assert 0.01 < 1 - pass_rate <= 0.05


def test_small_null_and_unknown_strata_use_pooled_cutoffs(spark, any_size):
    def make_text(seed: int, is_clean: bool) -> str:
        return generate_text(seed, 30).replace(" ", " " if is_clean else "## ")

    # In the only large stratum, good documents also contain symbols.
    rows = [
        (n, make_text(n, n % 10 > 0), [None, "a", "b", "c"][n % 4]) for n in range(400)
    ]
    rows += [(n, make_text(n, False), "code") for n in range(401, 1201, 2)]
    labels = [(n, int(n % 10 > 0)) for n, _, _ in rows] + [
        (None, 0),
        (1, None),
        (10, 1),
    ]
    schema = "doc_id long, text string, lang string"
    cutoffs = QualityCutoffs.fit(
        with_signals(create_df(spark, schema, *rows * 2)),
        create_df(spark, LABEL_SCHEMA, *labels),
    )
    assert collect_sorted(cutoffs.strata, "stratum", "n_good") == [
        (None, 360),
        ("code", 400),
    ]

    new_rows = [
        (1, make_text(1, False), None),
        (2, make_text(2, False), "new"),
        (3, make_text(3, True), "a"),
        (4, make_text(4, False), "code"),
    ]
    verdicts_df = cutoffs.judge(with_signals(create_df(spark, schema, *new_rows)))
    assert collect_sorted(verdicts_df, "doc_id", "failed_rules") == [
        (1, ["symbols"]),
        (2, ["symbols"]),
        (3, []),
        (4, []),
    ]
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)


def test_without_labels_only_base_rules_apply_and_passing_rows_are_unchanged(
    spark, any_size
):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "lang", F.lit(None).cast("string")
    )
    signals_df = with_signals(docs, "measures")
    cutoffs = QualityCutoffs.fit(
        signals_df, create_df(spark, LABEL_SCHEMA), signals_column="measures"
    )
    expected = [
        (*row, *CLASHING_COLUMNS, None)
        for row in make_edge_case_rows()
        if row[0] in (7, 40, 50, None) and row[1]
    ]
    assert_same_rows(cutoffs.drop_rejected(signals_df).collect(), expected)


def test_job_signals_match_sql_and_verdicts_match_labels(spark, corpus_dir, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, corpus_dir)
    assert_columns_match_sql(verdicts_df, "text_measures", corpus_dir)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    if corpus_dir == sample_dir:
        quality_labels = dict(read_rows(corpus_dir, "labels", "doc_id", "quality"))
        for label in (0, 1):
            retained_flags = [
                row.kept
                for row in verdicts_df.where("NOT base_failed").collect()
                if quality_labels.get(row.doc_id) == label
            ]
            assert sum(retained_flags) / len(retained_flags) == pytest.approx(
                label, abs=0.05
            )
