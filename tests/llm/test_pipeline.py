import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.sources.inputs import read_input
from tests.llm.support import documents, make_edge_case_rows, read_rows
from tests.llm.test_jaccard import brute_force_groups
from tests.support import collect_sorted


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_input(spark, sample_dir, "documents")
    texts_by_stage = [dict(collect_sorted(docs, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_rows(stage(spark, docs, sample_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        docs = filtered_df
        texts_by_stage.append(dict(collect_sorted(docs, "doc_id", "text")))
    _, non_toxic, high_quality, deduplicated = texts_by_stage

    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    for label, expected_retention in (
        (0, pytest.approx(1, abs=0.02)),
        (1, pytest.approx(0, abs=0.1)),
    ):
        retained_flags = [
            doc_id in non_toxic for doc_id, toxic in labels if toxic == label
        ]
        assert sum(retained_flags) / len(retained_flags) == expected_retention
    assert len(high_quality) > 0.75 * len(non_toxic)
    assert sum(
        bool(re.search(r"!!|###| \| ", text)) for text in high_quality.values()
    ) < 0.01 * len(high_quality)
    assert deduplicated.keys() == {
        group for _, _, group, _ in brute_force_groups(list(high_quality.items()))
    }

    completeness_df = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy("doc_id")
        .agg(F.sum("length") == F.max("doc_tokens"))
    )
    assert collect_sorted(completeness_df) == [
        (doc_id, True) for doc_id in sorted(deduplicated)
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, empty_corpus_dir, name
):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus_dir)
    if name == "packing":
        assert result.where("start = 0").count() == len(make_edge_case_rows())
    else:
        expected = {
            "toxicity": len(make_edge_case_rows()),
            "quality_rules": 6,
            "near_duplicates": len(make_edge_case_rows()) - 1,
        }
        assert (
            result.dtypes == docs.dtypes
            and result.exceptAll(docs).isEmpty()
            and result.count() == expected[name]
        )


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
