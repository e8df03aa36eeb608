"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words.

Each distinct word in a batch is segmented once. The ids match those of the `sentencepiece` package, which is used
here only to read the model file and to normalise texts. All operations are per row and need no shuffle.
"""

from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import sizes_to_offsets, slice_by_size, sum_lists
from tallyhouse.llm.piece_vocabulary import NO_PIECE, MergeVocabulary, PieceVocabulary
from tallyhouse.llm.runtime import Columns, ship_library, with_text_columns
from tallyhouse.llm.subwords import WordTokenCache
from tallyhouse.llm.viterbi import INSIDE_PIECE, segment
from tallyhouse.llm.words import code_points, split_texts, utf8_bytes

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
DECODE_IDS = 1 << 21


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add `piece_ids` and `n_byte_pieces`, the number of byte-fallback ids for out-of-vocabulary characters.

    With `verify`, `round_trip` indicates whether decoding reproduces the text. It is false if normalisation changes
    the text or the text contains the model's space marker. Without `verify`, it is null. Existing columns with these
    names are replaced. A null or empty text has no ids, and every row is encoded regardless of its other columns.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_path))
    output_schema = "piece_ids array<int>, n_byte_pieces long, round_trip boolean"
    return with_text_columns(docs, partial(_encode_batch, codec, verify), output_schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into `text`, replacing any existing column with that name.

    A null list decodes to an empty string. Control pieces are skipped, null and out-of-range ids decode as the
    unknown piece, and invalid UTF-8 is replaced by U+FFFD.
    """
    ship_library(encoded.sparkSession)
    codec = encoded.sparkSession.sparkContext.broadcast(PieceCodec(model_path))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                codec.value.decode(id_lists[chunk])
                for chunk in slice_by_size(sizes, DECODE_IDS)
            ]
        )

    return encoded.withColumn("text", decode(F.col("piece_ids").cast("array<long>")))


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model file. Models with user-defined symbols are rejected."""

    def __init__(self, path: str):
        model = self._model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in piece_to_id.items()
        }
        # Only user-defined symbols and the first merge of a BPE model have a score of 0. BPE scores are ranks.
        is_bpe = all(score.is_integer() for score in scores.values())
        if sum(score == 0 for score in scores.values()) > is_bpe:
            raise ValueError(f"{path} has user-defined symbols")
        self.vocabulary = (MergeVocabulary if is_bpe else PieceVocabulary)(
            piece_to_id, scores
        )
        self.is_byte = np.array([model.is_byte(piece_id) for piece_id in all_ids])

        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        self._spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        self._prefix = (
            model.normalize("a").removesuffix("a").replace(SPACE_MARK, " ").encode()
        )
        id_to_bytes = {
            piece_id: bytes([value]) for value, piece_id in enumerate(self._byte_ids)
        }
        id_to_bytes |= {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        } | {model.unk_id(): UNKNOWN_TEXT.encode()}
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in all_ids], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        words = split_texts(pa.array(normalised, pa.string()), self._word_starts)
        return words.concatenate(self._memo.ids(words.vocabulary))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        data, offsets = utf8_bytes(self._spellings.take(ids))
        starts = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())[
                :-1
            ]
        ]
        # Strip the model's dummy prefix, but keep a leading space that belongs to the unknown piece.
        starts_with_unknown = np.isin(starts, offsets[:-1][ids == self._model.unk_id()])
        prefixes = [
            b"" if is_unknown else self._prefix for is_unknown in starts_with_unknown
        ]
        byte_strings = (
            chunk.tobytes().removeprefix(prefix)
            for chunk, prefix in zip(np.split(data, starts[1:]), prefixes)
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_words)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return (
            np.flatnonzero(is_space[1:] & ~is_space[:-1] & (not self._spans_words)) + 1
        )

    def _seams(self, data: np.ndarray) -> np.ndarray:
        characters = code_points(data)
        starts = np.flatnonzero(data >> 6 != 2)
        return starts[1:][~self.vocabulary.adjoin(characters[:-1], characters[1:])]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting at boundaries no piece can span to keep inputs short in scripts without spaces."""
        fragments = split_texts(words, self._seams)
        data, byte_offsets = utf8_bytes(fragments.vocabulary)
        segmentation = segment(
            self.vocabulary,
            code_points(data),
            pc.utf8_length(fragments.vocabulary).to_numpy(),
        )

        # Work at the byte level from here, since an out-of-vocabulary character falls back to one id per byte.
        is_first_byte = data >> 6 != 2
        ids = segmentation[np.cumsum(is_first_byte) - 1]
        is_unknown = ids == NO_PIECE
        emit_mask = is_unknown | (is_first_byte & (ids != INSIDE_PIECE))
        ids = np.where(is_unknown, self._byte_ids[data], ids)[emit_mask]
        encoded = fragments.concatenate(
            pa.ListArray.from_arrays(sizes_to_offsets(emit_mask)[byte_offsets], ids)
        )
        return encoded if self.is_byte.any() else self._fuse_unknowns(encoded)

    def _fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown pieces into one, matching models without byte fallback."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.append(
            (ids != self._model.unk_id()) | (ids != np.roll(ids, 1)), True
        )
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )


def _encode_batch(shared: Broadcast, verify: bool, texts: pa.Array) -> Columns:
    codec: PieceCodec = shared.value
    ids = codec.encode(texts)
    return {
        "piece_ids": ids,
        "n_byte_pieces": sum_lists(
            codec.is_byte[ids.values.to_numpy()], ids.value_lengths().to_numpy()
        ),
        "round_trip": (
            pc.equal(codec.decode(ids), texts)
            if verify
            else pa.nulls(len(texts), pa.bool_())
        ),
    }
