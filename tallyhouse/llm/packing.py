"""Pack tokenised documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open bins (`open_windows`). A long document is first split into full sequences.
The remainder goes into the best-fitting open bin. If it fits in none, the fullest bin is emitted and a new one is
opened (Csirik and Johnson, 1991). Bins still open at the end are merged across partitions with the same algorithm,
a bounded number at a time. Only these remaining bins are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import (
    Columns,
    map_batches,
    materialize_with_metrics,
    text_batches,
    sanitized_text,
)
from tallyhouse.llm.subwords import SubwordEncoder
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.session import union_all

ID_TYPE = np.dtype("<u4")
MERGED_WINDOWS = 256

PIECE_COLUMNS = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_WORK_COLUMNS = f"{PIECE_COLUMNS}, packer long, is_open boolean"


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing configuration.

    `max_padding` limits the unused capacity of a bin that is evicted to open a new one. If the fullest bin exceeds it,
    the incoming document is split to fill that bin. Set `max_padding` to `max_tokens` to never split a document that
    fits in a single sequence.
    """

    end_id: int
    max_tokens: int = 2048
    open_windows: int = 64
    max_padding: int = 8

    def __post_init__(self):
        if self.max_tokens < 1 or self.open_windows < 1:
            raise ValueError("packing needs at least one window of one token")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, rules: PackingRules
) -> DataFrame:
    """Tokenise and pack documents, returning one `PIECE_COLUMNS` row per piece. Each token is in exactly one piece.

    `rules.end_id` is appended to each document and counted in `doc_tokens`, so null or empty text yields one token.
    `start` is the piece's position in its document, `offset` is its position in its sequence, and `token_ids` holds
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. Every row is packed, even if its
    `doc_id` is null or duplicated. Extra columns are ignored. The result is materialized, so it is stable across reads.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(SubwordEncoder(tokenizer_path))
    texts = ensure_min_parallelism(
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    )
    pieces = map_batches(texts, partial(_pack_partition, encoder, rules), _WORK_COLUMNS)
    round_outputs = []
    while True:
        pieces, metrics = materialize_with_metrics(
            pieces, leftovers=F.count_if("is_open"), last_packer=F.max("packer")
        )
        round_outputs.append(pieces.where("NOT is_open").drop("packer", "is_open"))
        if not metrics["leftovers"]:
            return union_all(round_outputs)
        pieces = _merge_open_bins(
            pieces.where("is_open"), rules, len(round_outputs), metrics["last_packer"]
        )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, per-piece `doc_ids` and `offsets`, and `token_ids`.

    Sequences are padded to `max_tokens`, except those with a power-of-two length, which can be batched as is.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(max_tokens - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ),
            padding,
        ).alias("token_ids"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, begin: int, end: int) -> "_Piece":
        return self._replace(
            start=self.start + begin,
            ids=self.ids[begin * ID_TYPE.itemsize : end * ID_TYPE.itemsize],
        )


@dataclass
class _Bin:
    room: int
    pieces: list[_Piece] = field(default_factory=list)


class _BinPacker:
    """Best-fit packer for one partition. Keeps open bins sorted fullest first and buffers the rows of emitted bins."""

    def __init__(self, rules: PackingRules, merge_round: int, number: int):
        self.rules, self.number = rules, number
        self.next_id = merge_round << 58 | number << 28
        self.windows: list[_Bin] = []
        self.rows: list[tuple] = []

    def add(self, document: _Piece) -> None:
        for begin in range(0, document.length, self.rules.max_tokens):
            self._place(
                document.part(begin, begin + self.rules.max_tokens),
                self.rules.open_windows,
            )

    def pour_together(self) -> None:
        """Compact the open bins by repacking their pieces sequentially, leaving at most one bin open."""
        pieces, self.windows = [
            piece for bin_ in self.windows for piece in bin_.pieces
        ], []
        for piece in pieces:
            self._place(piece, 1)

    def finish(self, for_good: bool) -> None:
        """Flush the open bins, as final sequences if `for_good` is set, or marked open for the next merge round."""
        while self.windows:
            self._emit(self.windows.pop(), is_open=not for_good)

    def take_rows(self) -> Columns:
        rows, self.rows = self.rows, []
        names = [column.split()[0] for column in _WORK_COLUMNS.split(",")]
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    def _place(self, piece: _Piece, open_windows: int) -> None:
        best_fit_idx = bisect_left(self.windows, piece.length, key=attrgetter("room"))
        if best_fit_idx < len(self.windows):
            self._put(piece, self.windows.pop(best_fit_idx))
        elif len(self.windows) < open_windows or piece.length == self.rules.max_tokens:
            self._put(piece, _Bin(self.rules.max_tokens))
        else:
            fullest_bin = self.windows.pop(0)
            if fullest_bin.room > self.rules.max_padding:
                fullest_bin.pieces.append(piece.part(0, fullest_bin.room))
                piece = piece.part(fullest_bin.room, piece.length)
            self._emit(fullest_bin)
            self._place(piece, open_windows)

    def _put(self, piece: _Piece, bin_: _Bin) -> None:
        bin_.pieces.append(piece)
        bin_.room -= piece.length
        if bin_.room:
            insort(self.windows, bin_, key=attrgetter("room"))
        else:
            self._emit(bin_)

    def _emit(self, bin_: _Bin, is_open: bool = False) -> None:
        offset = 0
        for piece in bin_.pieces:
            piece_fields = (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.ids,
                piece.doc_tokens,
            )
            self.rows.append(
                (*piece_fields, self.next_id, offset, self.number, is_open)
            )
            offset += piece.length
        self.next_id += 1


def _pack_partition(
    encoder: Broadcast, rules: PackingRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    packer = _BinPacker(rules, 0, TaskContext.get().partitionId())
    eos = np.array(rules.end_id, ID_TYPE).tobytes()
    for batch in text_batches(batches):
        encoded = encoder.value.encode(batch["text"])
        token_ids = encoded.values.to_numpy().astype(ID_TYPE)
        for doc_id, (begin, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(encoded.offsets.to_pylist())
        ):
            packer.add(
                _Piece(doc_id, end - begin + 1, 0, token_ids[begin:end].tobytes() + eos)
            )
        yield packer.take_rows()
    packer.finish(for_good=False)
    yield packer.take_rows()


def _merge_open_bins(
    leftovers: DataFrame, rules: PackingRules, merge_round: int, last_packer: int
) -> DataFrame:
    """Run one merge round, repacking the open bins of adjacent packers.

    Each packer contributes up to `rules.open_windows` bins to the first round and at most one to later rounds.
    """
    fan_in = max(MERGED_WINDOWS // (rules.open_windows if merge_round == 1 else 1), 2)

    def merge_group(pieces: pa.Table) -> pa.Table:
        packer = _BinPacker(rules, merge_round, pieces["packer"][0].as_py())
        # Longest-first order packs more tightly, and a total ordering keeps task retries deterministic.
        sorted_pieces = pieces.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        for row in sorted_pieces.to_pylist():
            packer.add(
                _Piece(row["doc_id"], row["doc_tokens"], row["start"], row["token_ids"])
            )
        packer.pour_together()
        packer.finish(for_good=last_packer < fan_in)
        return pa.table(packer.take_rows(), pieces.schema)

    reassigned = leftovers.withColumn("packer", F.expr(f"packer div {fan_in}"))
    return reassigned.groupBy("packer").applyInArrow(merge_group, _WORK_COLUMNS)
