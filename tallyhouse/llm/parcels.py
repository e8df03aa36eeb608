"""Shuffle NumPy columns as compressed binary blocks (parcels).

A corpus has about as many distinct n-grams as words. One Spark row per n-gram would take several times the size of the
text, so each task serializes its entries into a single row per target, and Spark shuffles those rows instead.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tallyhouse.llm.runtime import Columns, map_batches

PARCEL_SCHEMA = "address long, entries binary"
FAN_OUT = 1024
RELAY_BYTES = 16 << 20

_COLUMN_HEADER = struct.Struct("<cqq")


def pack(*columns: np.ndarray) -> bytes:
    """Serialize and compress arrays. Bytes are grouped by significance so small or sorted values compress well."""
    codec = pa.Codec("zstd", 1)
    parts = []
    for column in columns:
        byte_planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        compressed = codec.compress(
            np.ascontiguousarray(byte_planes).ravel(), asbytes=True
        )
        parts += [
            _COLUMN_HEADER.pack(
                column.dtype.char.encode(), column.nbytes, len(compressed)
            ),
            compressed,
        ]
    return b"".join(parts)


def unpack(packed: pa.BinaryScalar | bytes) -> list[np.ndarray]:
    """Deserialize the arrays in a payload produced by `pack`."""
    buf = memoryview(packed.as_buffer() if isinstance(packed, pa.Scalar) else packed)
    columns = []
    while len(buf):
        type_code, size, compressed_size = _COLUMN_HEADER.unpack_from(buf)
        end = _COLUMN_HEADER.size + compressed_size
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(
            pa.decompress(buf[_COLUMN_HEADER.size : end], size, "zstd", asbytes=True),
            np.uint8,
        )
        columns.append(
            np.stack(byte_planes.reshape(dtype.itemsize, -1), axis=1)
            .ravel()
            .view(dtype)
        )
        buf = buf[end:]
    return columns


def unpack_all(payloads: Iterable[pa.BinaryScalar | bytes]) -> list[np.ndarray]:
    """Deserialize one or more payloads with the same schema and concatenate their corresponding arrays."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, payloads))]


@dataclass(frozen=True)
class Runs:
    """Columnar entries grouped into contiguous runs. Each run has a size, a source and a target, and is never split."""

    sources: np.ndarray
    targets: np.ndarray
    sizes: np.ndarray
    columns: list[np.ndarray]

    @classmethod
    def of(cls, parcels: Iterable[pa.BinaryScalar]) -> "Runs":
        """Deserialize one or more parcels into runs sorted by source, regardless of arrival order."""
        sources, targets, sizes, *columns = unpack_all(parcels)
        return next(
            cls(sources, targets, sizes, columns).select(
                [np.argsort(sources, kind="stable")]
            )
        )

    def select(self, index_groups: Iterable[np.ndarray]) -> Iterator["Runs"]:
        """Yield the selected runs for each array of run indices."""
        offsets = sizes_to_offsets(self.sizes)
        for run_indices in index_groups:
            entry_indices = concat_ranges(offsets[run_indices], self.sizes[run_indices])
            columns = [column[entry_indices] for column in self.columns]
            yield Runs(
                self.sources[run_indices],
                self.targets[run_indices],
                self.sizes[run_indices],
                columns,
            )

    def reply(self, *columns: np.ndarray) -> "Runs":
        """Build response runs with sources and targets swapped. Each column must hold one value per entry."""
        return Runs(self.targets, self.sources, self.sizes, list(columns))


@dataclass(frozen=True)
class ShuffleRoute:
    """Multi-stage shuffle routing to a given number of targets with consecutive or hashed ids.

    Each batch is split into at most about `fan_out` parcels, which would otherwise shrink to single entries on a large
    corpus. With more targets than that, parcels are partitioned by the low-order digits of the target id in base
    `fan_out`. Each subsequent shuffle merges them and repartitions on one more digit.
    """

    targets: int
    fan_out: int = FAN_OUT

    def parcels(self, runs: Runs, num_digits: int = 1) -> Columns:
        """Serialize `runs` into `PARCEL_SCHEMA` rows, one per address."""
        num_buckets = self.fan_out**num_digits
        addresses = (
            runs.targets if num_buckets >= self.targets else runs.targets % num_buckets
        )
        order = np.argsort(addresses, kind="stable")
        distinct, group_starts = np.unique(addresses[order], return_index=True)
        groups = runs.select(np.split(order, group_starts)[1:])
        return {
            "address": distinct,
            "entries": [
                pack(g.sources, g.targets, g.sizes, *g.columns) for g in groups
            ],
        }

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Reshuffle until each parcel's address equals the target of all its runs."""
        num_digits = 1
        while self.fan_out**num_digits < self.targets:
            num_digits += 1
            shuffled = parcels.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            parcels = map_batches(
                shuffled, partial(self._relay, num_digits), PARCEL_SCHEMA
            )
        return parcels

    def _relay(
        self, num_digits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        buffered, buffered_bytes = [], 0
        for parcel in (parcel for batch in batches for parcel in batch["entries"]):
            buffered.append(parcel)
            buffered_bytes += parcel.as_buffer().size
            if buffered_bytes >= RELAY_BYTES:
                yield self.parcels(Runs.of(buffered), num_digits)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield self.parcels(Runs.of(buffered), num_digits)
