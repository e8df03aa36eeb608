import random
import re
import textwrap
from itertools import pairwise

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.licenses import WORD, LicenseScanner
from tests.llm.support import (
    ascii_lower,
    assert_columns_match_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.parametrize("containment", [0.3, 0.6, 1.0])
def test_filtered_block_matches_equal_brute_force(spark, containment):
    rng = random.Random(0)

    def sample_words(count: int) -> list[str]:
        return rng.choices("abcdef", weights=[9, 5, 3, 2, 1, 1], k=count)

    templates = [sample_words(rng.randint(2, 10)) for _ in range(12)] + [
        ["never", "seen", "a", "a", "b"]
    ]
    texts = [sample_words(rng.randint(0, 70)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text), 10):
            block_bigrams = set(pairwise(text[start : start + 20]))
            scores = [
                len(block_bigrams & bigrams) / len(bigrams)
                for bigrams in (set(pairwise(template)) for template in templates)
            ]
            expected += [
                (doc_id, start, "x", i, score)
                for i, score in enumerate(scores)
                if score >= containment
            ]

    scanner = LicenseScanner(
        {"x": list(map(" ".join, templates))}, {}, containment, block_words=20
    )
    assert_same_rows(
        scanner.matches(
            documents(spark, list(enumerate(map(" ".join, texts))))
        ).collect(),
        expected,
    )


def test_scan_detects_embedded_wrapped_and_reworded_notices(spark):
    reworded = textwrap.fill(
        TEMPLATES["mit"][-1].replace("any person", "anybody").upper(),
        30,
        initial_indent="# ",
    )
    rows = [
        (1, f"{generate_text(1, 120)}\n{reworded}\n{generate_text(2, 500)}"),
        (
            2,
            f"{generate_text(3, 30_000)} Licensed under CC BY-NC 4.0. All rights reserved.",
        ),
        (3, "An Apache license, or the MIT-License; not a general license."),
        (4, "Rights of all kinds are reserved for the public, in general."),
    ]
    findings_df = LicenseScanner().scan(documents(spark, rows))
    assert collect_sorted(
        findings_df,
        "doc_id",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
    ) == [
        (1, 0, None, None, "", "mit"),
        (2, 0, None, None, "", "cc-by-nc,proprietary"),
        (3, 2, 1, 5, "apache,mit", "apache,mit"),
        (4, 0, None, None, "", ""),
    ]
    assert [score for _, score in collect_sorted(findings_df, "doc_id", "score")] == [
        pytest.approx(0.88, abs=0.02),
        1,
        0,
        0,
    ]


def test_scan_returns_one_result_per_edge_case_row(spark):
    rows = make_edge_case_rows() + [
        (None, "All rights reserved"),
        (50, "All rights reserved"),
    ]
    labels = [""] * len(make_edge_case_rows()) + ["proprietary"] * 2
    expected = [
        (row[0], len(re.findall(WORD, ascii_lower(row[1]))), label)
        for row, label in zip(rows, labels)
    ]
    assert_same_rows(
        collect_sorted(
            LicenseScanner().scan(documents(spark, rows)), "doc_id", "n_words", "labels"
        ),
        expected,
    )


def test_scanner_rejects_template_longer_than_half_a_block():
    with pytest.raises(ValueError, match="half a block"):
        LicenseScanner({"long": [generate_text(0, 200)]})


def test_job_finds_all_named_licenses(spark, corpus_dir):
    findings_df = jobs.license_findings(spark, corpus_dir)
    assert_columns_match_sql(findings_df, "license_phrases", corpus_dir)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in findings_df.collect()
    )
