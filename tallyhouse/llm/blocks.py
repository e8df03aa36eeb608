"""Corpus storage as materialized blocks of hashed words, with sharded lookup tables on 64-bit keys.

Each block sends its deduplicated keys to the shards that own them and receives the values in the same order. A word
or phrase is therefore shuffled once per block regardless of its frequency, which prevents skew from hot keys.
The shard count scales with the corpus to keep shard size bounded. Nothing is broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_sorted_indices, mix64, take_or_default
from tallyhouse.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    ShuffleRoute,
    Runs,
    pack,
    unpack,
)
from tallyhouse.llm.runtime import (
    Columns,
    arrow_schema,
    map_batches,
    materialize_rows,
    materialize_with_metrics,
    text_batches,
    sanitized_text,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.session import get_shuffle_partitions, union_all
from tallyhouse.sources.scratch import create_scratch_dir

BLOCK_BYTES = 12 << 20
SHARD_KEYS = 1_500_000
FAN_OUT_SETTING = "spark.tallyhouse.llm.fanOut"


@dataclass(frozen=True)
class Block:
    """A batch of dictionary-encoded documents. `sizes` holds their word counts and `codes` indexes into `hashes`."""

    address: int
    ids: pa.Array
    sizes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def all_in(cls, batch: pa.RecordBatch | pa.Table) -> Iterator["Block"]:
        for address, ids, words in zip(batch["address"], batch["ids"], batch["words"]):
            yield cls(address.as_py(), ids.values, *unpack(words))

    def send(
        self, shards: ShuffleRoute, keys: np.ndarray, *values: np.ndarray
    ) -> Columns:
        """Build shuffle messages that range-partition the sorted distinct `keys` and their values across shards."""
        shard_ids, sizes = np.unique(_assign_shards(keys, shards), return_counts=True)
        return shards.parcels(
            Runs(np.full(len(sizes), self.address), shard_ids, sizes, [keys, *values])
        )


@dataclass(frozen=True)
class KeyTable:
    """A sharded key-value table. Each non-empty shard is one `PARCEL_SCHEMA` row of sorted keys and their values."""

    rows: DataFrame
    shards: ShuffleRoute

    @classmethod
    def of_sums(
        cls,
        messages: DataFrame,
        shards: ShuffleRoute,
        finalize: Callable[..., np.ndarray],
        output_dir: str,
    ) -> "KeyTable":
        """Sum the values from all blocks by key, apply `finalize` to the sums and materialize the result."""
        schema = arrow_schema(PARCEL_SCHEMA)

        def sum_by_key(shard_messages: pa.Table) -> pa.Table:
            runs = Runs.of(shard_messages["entries"])
            keys, inverse = np.unique(runs.columns[0], return_inverse=True)
            values = finalize(
                *[np.bincount(inverse, column) for column in runs.columns[1:]]
            )
            return pa.table(
                {"address": runs.targets[:1], "entries": [pack(keys, values)]}, schema
            )

        return cls(
            materialize_rows(
                shards.deliver(messages)
                .groupBy("address")
                .applyInArrow(sum_by_key, PARCEL_SCHEMA),
                output_dir,
            ),
            shards,
        )


@dataclass(frozen=True)
class Corpus:
    """Materialized blocks with corpus-wide document and word counts."""

    rows: DataFrame
    blocks: ShuffleRoute
    documents: int
    words: int

    @classmethod
    def of(
        cls, docs: DataFrame, id_col: Column, tokenize: Callable[[pa.Array], Words]
    ) -> "Corpus":
        """Build a corpus, tokenizing each text once. `id_col` is any expression the caller uses to identify a row."""
        texts_df = ensure_min_parallelism(
            docs.select(id_col.alias("id"), sanitized_text().alias("text"))
        )

        def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch_index, batch in enumerate(text_batches(batches, BLOCK_BYTES)):
                words = tokenize(batch["text"])
                # Assign the smallest codes to the most frequent words for better compression.
                by_frequency = np.argsort(
                    -np.bincount(words.codes, minlength=len(words.vocabulary)),
                    kind="stable",
                )
                codes = np.argsort(by_frequency).astype(np.int32)[words.codes]
                yield {
                    "address": mix64(
                        np.array([TaskContext.get().partitionId() << 32 | batch_index])
                    ).view(np.int64),
                    "ids": pa.ListArray.from_arrays([0, len(batch["id"])], batch["id"]),
                    "n_words": [len(codes)],
                    "words": [pack(words.sizes, codes, words.hashes()[by_frequency])],
                }

        columns = f"address long, ids array<{texts_df.schema['id'].dataType.simpleString()}>, n_words long, words binary"
        metric_exprs = dict(
            blocks=F.count("*"), documents=F.sum(F.size("ids")), words=F.sum("n_words")
        )
        blocks_df, metrics = materialize_with_metrics(
            map_batches(texts_df, encode_blocks, columns), **metric_exprs
        )
        fan_out = int(docs.sparkSession.conf.get(FAN_OUT_SETTING, str(FAN_OUT)))
        return cls(
            blocks_df,
            ShuffleRoute(metrics["blocks"], fan_out),
            metrics["documents"],
            metrics["words"],
        )

    def shards(self, keys_per_word: int = 1) -> ShuffleRoute:
        """Return a route with enough shards to cap each at about `SHARD_KEYS` keys and maintain parallelism."""
        max_keys = keys_per_word * (self.words + 2 * self.documents)
        min_shards = min(
            get_shuffle_partitions(self.rows.sparkSession), 4 * self.blocks.targets
        )
        return ShuffleRoute(
            max(max_keys // SHARD_KEYS + 1, min_shards), self.blocks.fan_out
        )

    def map(
        self, func: Callable[..., Columns], columns: str, *lookups: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block, also passing the values for that block's keys from each of `lookups`."""
        if not lookups:
            return map_batches(
                self.rows,
                lambda batches: (
                    func(block) for batch in batches for block in Block.all_in(batch)
                ),
                columns,
            )
        schema = arrow_schema(columns)
        lookup_ids = range(len(lookups))

        def apply_with_lookups(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            entries_by_lookup = [
                responses["entries"].filter(pc.equal(responses["question"], i))
                for i in lookup_ids
            ]
            values = [
                Runs.of(entries).columns[0] if len(entries) else np.empty(0, np.int64)
                for entries in entries_by_lookup
            ]
            return pa.table(func(next(Block.all_in(block_rows)), *values), schema)

        tagged_df = union_all(
            self.blocks.deliver(lookups[i]).withColumn("question", F.lit(i))
            for i in lookup_ids
        )
        return (
            self.rows.groupBy("address")
            .cogroup(tagged_df.groupBy("address"))
            .applyInArrow(apply_with_lookups, columns)
        )

    def count(
        self,
        count_keys: Callable[[Block], Sequence[np.ndarray]],
        shards: ShuffleRoute,
        table_dir: str | None = None,
    ) -> tuple[DataFrame, KeyTable]:
        """Sum key counts across blocks. `count_keys` returns a block's sorted distinct keys and their counts.

        Returns the totals both as lookup results for `map` and as a `KeyTable`, which is empty unless `table_dir` is set.
        """
        columns = f"{PARCEL_SCHEMA}, is_table boolean"
        blocks = self.blocks
        schema = arrow_schema(columns)

        def sum_by_key(shard_messages: pa.Table) -> pa.Table:
            runs = Runs.of(shard_messages["entries"])
            keys, inverse = np.unique(runs.columns[0], return_inverse=True)
            totals = _downcast_counts(np.bincount(inverse, runs.columns[1]))
            responses = blocks.parcels(runs.reply(totals[inverse]))
            parts = [responses | {"is_table": [False] * len(responses["address"])}]
            if table_dir:
                parts.append(
                    {
                        "address": runs.targets[:1],
                        "entries": [pack(keys, totals)],
                        "is_table": [True],
                    }
                )
            return pa.concat_tables(pa.table(part, schema) for part in parts)

        def emit_partial_counts(block: Block) -> Columns:
            keys, counts = count_keys(block)
            return block.send(shards, keys, _downcast_counts(counts))

        by_shard = shards.deliver(self.map(emit_partial_counts, PARCEL_SCHEMA)).groupBy(
            "address"
        )
        totals_df = materialize_rows(
            by_shard.applyInArrow(sum_by_key, columns), table_dir
        )
        return totals_df.where("NOT is_table").drop("is_table"), KeyTable(
            totals_df.where("is_table").drop("is_table"), shards
        )

    def look_up(
        self,
        get_keys: Callable[[Block], np.ndarray],
        table: KeyTable,
        num_passes: int = 1,
    ) -> DataFrame:
        """Look up each block's sorted distinct keys, given by `get_keys`, and return the results for `map`.

        Missing keys map to 0. Each pass covers a fraction of the shards and needs only that fraction of the shuffle space.
        """
        schema = arrow_schema(PARCEL_SCHEMA)
        blocks = self.blocks
        shards = table.shards

        def look_up_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests):
                return schema.empty_table()
            runs = Runs.of(requests["entries"])
            keys, values = (
                unpack(shard["entries"][0])
                if len(shard)
                else np.empty((2, 0), np.uint8)
            )
            return pa.table(
                blocks.parcels(
                    runs.reply(
                        take_or_default(
                            values, find_sorted_indices(keys, runs.columns[0])
                        )
                    )
                ),
                schema,
            )

        def build_requests(pass_index: int, block: Block) -> Columns:
            keys = get_keys(block)
            return block.send(
                shards, keys[_assign_shards(keys, shards) % num_passes == pass_index]
            )

        output_dir = create_scratch_dir(self.rows.sparkSession, "answers")
        for pass_index in range(num_passes):
            requests_by_shard = shards.deliver(
                self.map(partial(build_requests, pass_index), PARCEL_SCHEMA)
            ).groupBy("address")
            table_by_shard = table.rows.where(
                F.col("address") % num_passes == pass_index
            ).groupBy("address")
            responses_df = materialize_rows(
                requests_by_shard.cogroup(table_by_shard).applyInArrow(
                    look_up_in_shard, PARCEL_SCHEMA
                ),
                output_dir,
            )
        return responses_df


def _assign_shards(keys: np.ndarray, shards: ShuffleRoute) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards.targets) >> 32).view(np.int64)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.int32 if counts.max(initial=0) < 2**31 else np.int64)
