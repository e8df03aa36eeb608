import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, packing
from tallyhouse.llm.packing import PackingRules, assemble_sequences, pack_documents
from tallyhouse.llm.subwords import tokenizer_file
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows


@pytest.fixture
def path() -> str:
    return tokenizer_file(jobs.PACKING_TOKENIZER)


def encode_documents(tokenizer_path: str, rows: list[tuple]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def get_contiguous_lengths(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, int]:
    """Return the total length of each group, asserting that its pieces are contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in pieces:
        groups[piece[group_col]].append((piece[offset_col], piece.length))
    for spans in groups.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return {key: sum(length for _, length in spans) for key, spans in groups.items()}


@pytest.mark.parametrize("open_windows", [1, 5])
def test_each_token_is_packed_exactly_once_across_merges(
    spark, path, monkeypatch, open_windows
):
    monkeypatch.setattr(packing, "MERGED_WINDOWS", 2)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id % 45)) for doc_id in range(100, 400)
    ]
    rules = PackingRules(
        end_id=1, max_tokens=100, open_windows=open_windows, max_padding=3
    )
    pieces = pack_documents(documents(spark, rows), path, rules).collect()

    packed_tokens = Counter(
        (p.doc_id, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(np.frombuffer(p.token_ids, "<u4"), p.start)
    )
    assert packed_tokens == Counter(
        (row[0], *indexed_token)
        for row, ids in zip(rows, encode_documents(path, rows))
        for indexed_token in enumerate(ids)
    )
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert lengths[1] >= 97 and lengths[-1] == 100


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = packing._BinPacker(
        PackingRules(end_id=1, max_tokens=10, open_windows=2, max_padding=10), 0, 0
    )
    for doc_id, length in enumerate([5, 7, 2, 6, 4]):
        packer.add(packing._Piece(doc_id, length, 0, bytes(4 * length)))
    packer.finish(for_good=False)
    rows = packer.take_rows()
    assert list(zip(rows["sequence_id"], rows["doc_id"])) == [
        (0, 1),
        (0, 2),
        (1, 3),
        (1, 4),
        (2, 0),
    ]
    assert rows["is_open"] == [False] * 4 + [True]


def test_short_documents_are_not_split_when_padding_is_allowed(spark, path):
    rows = [(doc_id, generate_text(doc_id, doc_id % 12)) for doc_id in range(200)]
    rules = PackingRules(end_id=1, max_tokens=64, open_windows=4, max_padding=64)
    assert (
        pack_documents(documents(spark, rows), path, rules)
        .where("length != doc_tokens")
        .isEmpty()
    )


@pytest.mark.parametrize(("text", "padded_length"), [("a a a", 4), ("a a", 16)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, path, text, padded_length
):
    pieces_df = pack_documents(
        documents(spark, [(7, text)]), path, PackingRules(end_id=1, max_tokens=16)
    )
    (sequence,), (ids,) = assemble_sequences(
        pieces_df, 16, pad_id=300
    ).collect(), encode_documents(path, [(7, text)])
    assert (sequence.doc_ids, sequence.offsets, sequence.n_tokens) == (
        [7],
        [0],
        len(ids),
    )
    assert list(np.frombuffer(sequence.token_ids, "<u4")) == ids + [300] * (
        padded_length - len(ids)
    )


def test_job_packs_all_tokens_with_bounded_padding(spark, path, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        row[0]: np.array(ids, "<u4")
        for row, ids in zip(rows, encode_documents(path, rows))
    }
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert all(2040 <= length <= 2048 for length in lengths[1:])
