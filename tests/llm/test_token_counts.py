import json
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.subwords import SubwordEncoder, tokenizer_file
from tallyhouse.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    count_tokens,
    replace_matches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_sorted

FRAGMENTS = [*"  \n\t'a7.é́ 😀", "  ", "\r\n", "'s", "ll", "Word", "42"]


@pytest.fixture(params=[jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def path(request) -> str:
    return tokenizer_file(request.param)


def encode_full_texts(path: str, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def generate_random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_piecewise_encoding_matches_full_text_encoding(path):
    rng = random.Random(0)
    encoder = SubwordEncoder(path)
    for texts in (
        [generate_random_text(rng, 30) for _ in range(2000)],
        EDGE_CASE_TEXTS[1:],
        [""],
        EDGE_CASE_TEXTS[1:],
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_full_texts(
            path, texts
        )


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(tmp_path):
    tokenizer_config = json.loads(
        Path(tokenizer_file(jobs.COUNTING_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="pre-tokens"):
        SubwordEncoder(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("leaf_words", [1, 4])
def test_incremental_counts_match_full_recount_after_random_edits(
    spark, path, leaf_words
):
    rng = random.Random(leaf_words)
    rows = []
    edited_texts = []
    for doc_id in range(500):
        text = original = generate_random_text(rng, 80)
        edits = []
        for _ in range(rng.randint(0, 12)):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 1, 2, 5, 60])
            edits.append(
                (start, length, generate_random_text(rng, rng.choice([0, 1, 2, 50])))
            )
            text = text[:start] + edits[-1][2] + text[start + length :]
        rows.append((doc_id, original, edits[:6], edits[6:]))
        edited_texts.append(text)
    schema = f"doc_id long, text string, first {EDITS_TYPE}, later {EDITS_TYPE}"
    counts_df = count_tokens(create_df(spark, schema, *rows), path, leaf_words)
    for column in ("first", "later"):
        counts_df = apply_edits(counts_df, F.col(column), path, leaf_words)
    expected = zip(
        range(500), edited_texts, map(len, encode_full_texts(path, edited_texts))
    )
    assert collect_sorted(counts_df, "doc_id", "text", "n_tokens") == list(expected)


def test_edit_reencodes_only_nearby_text(spark):
    path = tokenizer_file(jobs.COUNTING_TOKENIZER)
    text = f"{generate_text(1, 20_000)} MARK {generate_text(2, 20_000)}"
    row = replace_matches(
        count_tokens(documents(spark, [(1, text)]), path), "MARK", "two words", path
    ).first()
    assert row.n_tokens == len(
        encode_full_texts(path, [text.replace("MARK", "two words")])[0]
    )
    assert row.n_edits == 1 and row.reencoded_chars < len(text) / 200


def test_handles_invalid_edits_and_null_token_trees(spark):
    path = tokenizer_file(jobs.COUNTING_TOKENIZER)
    edits = [
        None,
        [None],
        [(None, None, None)],
        [(99, 5, "!")],
        [(-2, 5, "A")],
        [(4, -1, "x")],
    ]
    df = create_df(
        spark, f"doc_id long, edits {EDITS_TYPE}", *enumerate(edits)
    ).withColumn("text", F.lit("one two"))
    edited_df = apply_edits(
        df.withColumn("token_tree", F.lit(None).cast("binary")), F.col("edits"), path
    )
    texts = ["one two"] * 3 + ["one two!", "A two", "one xtwo"]
    assert collect_sorted(edited_df, "doc_id", "text", "n_tokens") == list(
        zip(range(6), texts, map(len, encode_full_texts(path, texts)))
    )


def test_counts_tokens_for_all_edge_case_rows(spark, path):
    ids, texts = zip(*make_edge_case_rows())
    expected = zip(
        ids, map(len, encode_full_texts(path, [text or "" for text in texts]))
    )
    assert_same_rows(
        collect_sorted(
            count_tokens(documents(spark, make_edge_case_rows()), path),
            "doc_id",
            "n_tokens",
        ),
        expected,
    )


def test_job_counts_tokens_before_and_after_masking(spark, corpus_dir):
    rows = sorted(read_rows(corpus_dir, "documents", "doc_id", "text"))
    path = tokenizer_file(jobs.COUNTING_TOKENIZER)
    original_texts = [text or "" for _, text in rows]
    masked_texts = [
        re.sub(jobs.EMAIL_ADDRESS, "<EMAIL>", text) for text in original_texts
    ]
    expected = zip(
        [row[0] for row in rows],
        map(len, encode_full_texts(path, original_texts)),
        map(len, encode_full_texts(path, masked_texts)),
    )
    counts_df = jobs.masked_token_counts(spark, corpus_dir)
    assert collect_sorted(counts_df, "doc_id", "n_tokens_before", "n_tokens") == list(
        expected
    )
