from collections.abc import Iterator

import pytest

from tallyhouse.llm.blocks import FAN_OUT_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import FORCE_SKEW_JOIN_CONF, add_input_file, create_df, settings


@pytest.fixture(
    params=[{}, FORCE_SKEW_JOIN_CONF | {FAN_OUT_SETTING: "2"}], ids=["small", "large"]
)
def any_corpus_size(spark, request) -> Iterator[None]:
    """Run a test twice: with defaults, and with the salting and multi-stage shuffles used for very large corpora."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        "MIT\nLicense, mit licenses; General-Public LICENSE apache_license",
    ]
    docs = [
        {"doc_id": doc_id, "text": text, "lang": ["xx", None][doc_id % 2]}
        for doc_id, text in enumerate(texts)
    ]
    labels = [(1, None, None), (3, 1, 0), (6, 0, 1), (13, 1, 0), (999, 1, 1)]
    return _write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), docs, labels)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _write_corpus(spark, output_dir, docs: list[dict], labels: list[tuple]) -> str:
    add_input_file(output_dir, "documents", docs)
    add_input_file(
        output_dir,
        "labels",
        create_df(spark, "doc_id long, quality int, toxic int", *labels).toArrow(),
    )
    return str(output_dir)
