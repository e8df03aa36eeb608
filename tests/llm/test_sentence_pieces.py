import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs
from tallyhouse.llm.piece_vocabulary import PieceVocabulary
from tallyhouse.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tallyhouse.llm.subwords import tokenizer_file
from tallyhouse.llm.viterbi import viterbi
from tests.llm.support import documents, make_edge_case_rows, read_rows
from tests.support import assert_same_rows, create_df, collect_sorted


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def package(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def test_encoding_matches_sentencepiece_for_random_pieces_and_whitespace(path, package):
    rng = random.Random(0)
    pieces = [
        package.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, package.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(6000)]
    texts += [
        "".join(rng.choices("ab -=.\n▁", k=rng.randint(0, 40))) for _ in range(2000)
    ]
    texts += [
        f"x{char * count}y{char * count}" for char in " =-a" for count in range(70)
    ]
    assert PieceCodec(path).encode(pa.array(texts)).to_pylist() == package.encode(texts)


def test_encoding_matches_sentencepiece_for_very_long_words(path, package):
    rng = random.Random(2)
    texts = [
        "a" * 200_001,
        " " * 5000,
        f"x{'-' * 5003}",
        "".join(rng.choices("acgt", k=100_000)),
    ]
    texts += [
        "".join(rng.choice("aeinst") * rng.randint(1, max_repeats) for _ in range(600))
        for max_repeats in (1, 3, 40)
    ]
    assert PieceCodec(path).encode(pa.array(texts)).to_pylist() == package.encode(texts)


def test_viterbi_finds_highest_scoring_unigram_segmentation():
    rng = random.Random(1)
    pieces = ["a", "b", "ab", "ba", "aa", "aba", "bab", "abab", "bbb"]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}

    def compute_best_score(word: str) -> float:
        return max(
            (
                score + compute_best_score(word[len(p) :])
                for p, score in scores.items()
                if word.startswith(p)
            ),
            default=0,
        )

    words = ["".join(letters) for letters in product("ab", repeat=8)]
    vocabulary = PieceVocabulary(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}, scores
    )
    for word, ids_by_end_position in zip(
        words, viterbi(vocabulary, np.array([list(map(ord, word)) for word in words]))
    ):
        segmentation = [
            pieces[piece_id] for piece_id in ids_by_end_position if piece_id >= 0
        ]
        assert "".join(segmentation) == word and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(compute_best_score(word))


def test_edge_case_rows_round_trip(spark, path, package):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, make_edge_case_rows()), path).drop("text"), path
    )
    expected = [
        (doc_id, text or "", package.encode(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted(decoded_df, "doc_id", "text", "piece_ids"), expected
    )


def test_decodes_null_special_and_invalid_ids(spark, path, package):
    word_id = package.piece_to_id("▁word")
    invalid_byte_id = package.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, invalid_byte_id],
        [word_id, None, 10**6, -1],
        [0, word_id],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "row int, piece_ids array<int>", *enumerate(id_lists)), path
    )
    expected = [
        "",
        "",
        "word word",
        "word\ufffd",
        package.decode([word_id, 0, 0, 0]),
        package.decode([0, word_id]),
    ]
    assert collect_sorted(decoded_df, "row", "text") == list(enumerate(expected))


def test_text_with_whitespace_marker_fails_round_trip_check(spark, path):
    encoded_df = encode_pieces(
        documents(spark, [(1, "a▁b"), (2, "a b")]), path, verify=True
    )
    assert collect_sorted(encoded_df, "doc_id", "round_trip") == [(1, False), (2, True)]


def test_job_piece_ids_match_sentencepiece(spark, package, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, True, package.encode(text or "")) for doc_id, text in rows
    )
    encoded_df = jobs.sentence_piece_ids(spark, corpus_dir).select(
        "doc_id", "round_trip", "piece_ids"
    )
    assert sorted(map(tuple, encoded_df.collect())) == expected
