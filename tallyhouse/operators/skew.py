"""Utilities for handling data skew, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
the case for a deduplicated or aggregated side. Hot keys are therefore detected by row count and salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.collation import case_insensitive_columns
from tallyhouse.functions.compare import to_comparable
from tallyhouse.functions.measures import total
from tallyhouse.session import get_shuffle_partitions, make_unique_column_name
from tallyhouse.sources.scratch import (
    checkpoint_to_disk,
    checkpoint_with_metrics,
    temporary,
)

HOT_KEY_MIN_ROWS_SETTING = "spark.tallyhouse.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 20_000
# After repartitioning, a task holds rows for both deduplication and aggregation, so it gets a third of the usual rows.
REPARTITION_FACTOR = 3


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. This does not force a broadcast."""
    return fits_broadcast(
        df.sparkSession, df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast threshold."""
    return (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the in-memory size of the columns, regardless of file compression."""
    return total(
        F.octet_length(
            F.concat_ws("", *[F.col(name).cast("string") for name in columns])
        )
        + 8 * len(columns)
    )


@dataclass(frozen=True)
class KeySet:
    """Checkpointed distinct keys with their size and range, used to prefilter a large table before a join."""

    rows: DataFrame
    size: int
    in_range: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeySet":
        is_integral = isinstance(df.schema[keys[0]].dataType, IntegralType)
        range_key = F.col(keys[0]) if is_integral else F.lit(0)
        distinct_keys, metrics = checkpoint_with_metrics(
            df.select(*keys).distinct(),
            size=estimate_size_bytes(keys),
            least=F.min(range_key),
            most=F.max(range_key),
        )
        return cls(
            distinct_keys,
            metrics["size"],
            range_key.between(metrics["least"], metrics["most"]),
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` by the key set. The result may still contain non-matching rows.

        The range filter lets the scan skip data, and a small enough key set is also applied as a broadcast semi join.
        """
        df = df.where(self.in_range)
        if not fits_broadcast(df.sparkSession, self.size):
            return df
        return df.join(F.broadcast(self.rows), self.rows.columns, "left_semi").select(
            *df.columns
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the key set."""
        if fits_broadcast(df.sparkSession, self.size):
            return self.narrow(df)
        return skew_join(
            self.narrow(df), self.rows, self.rows.columns, "left_semi"
        ).select(*df.columns)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys whose row count exceeds both the per-task average and the configured minimum.

    By this definition, there are always fewer hot keys than shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_counts = (
        df.select(_key_hash(keys).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("size"))
    )
    top_counts = key_counts.orderBy(F.desc("size")).take(num_partitions + 1)
    total_rows = top_counts[0].size if top_counts else 0
    threshold = max(
        int(spark.conf.get(HOT_KEY_MIN_ROWS_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS))),
        total_rows / num_partitions,
    )
    return [
        row.key for row in top_counts if row.key is not None and row.size > threshold
    ]


def is_hot_key(keys: Sequence[Column | str], hot: Sequence[int]) -> Column:
    """Return a predicate matching rows with one of the keys returned by `find_hot_keys`."""
    return _key_hash(keys).isin(list(hot))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    hot: Sequence[int] | None = None,
    hot_right: Sequence[int] = (),
) -> DataFrame:
    """Perform an equi-join that tolerates skewed join keys, including nulls, on the left side.

    If the right side is small, Spark is left to broadcast it. Otherwise each hot key's left rows are salted across all
    partitions, and only that key's right rows are replicated. Keys in `hot_right` are salted with the sides swapped.
    Join keys must have the same type on both sides, or be integers on both.

    Detecting hot keys takes a pass over the left side. Pass `like` to count a cheaper DataFrame with the same
    keys instead, such as the input before deduplication. In loops, pass `hot` to count only once.
    """
    if how not in (
        ("inner", "left") if hot_right else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join cannot be salted")
    for key in keys:
        types = left.schema[key].dataType, right.schema[key].dataType
        if len({t.simpleString() for t in types}) > 1 and not all(
            isinstance(t, IntegralType) for t in types
        ):
            raise ValueError(
                f"the key {key} is {types[0].simpleString()} on one side only"
            )
    if hot is None and case_insensitive_columns(left.schema).intersection(keys):
        return _join_on_collated_keys(left, right, keys, how, like)
    if hot is None:
        hot = (
            []
            if is_broadcastable(right)
            else find_hot_keys(left if like is None else like, keys)
        )

    salt_cols = []
    if hot:
        salt_cols.append(make_unique_column_name(left, *right.columns))
        left, right = _salt_hot_keys(left, right, keys, hot, salt_cols[-1])
    if not (hot_right := sorted(set(hot_right) - set(hot))):
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)
    salt_cols.append(make_unique_column_name(left, *right.columns))
    match_col = make_unique_column_name(left, *salt_cols)
    is_replicated = is_hot_key(_cast_keys_like(right, keys), hot_right) & ~_any_null(
        keys
    )
    right, left = _salt_hot_keys(
        right.withColumn(match_col, F.lit(True)), left, keys, hot_right, salt_cols[-1]
    )
    # A replicated left row always has a match, so its unmatched copies must be dropped.
    return (
        left.join(right, [*keys, *salt_cols], how)
        .where(F.col(match_col) | ~is_replicated)
        .drop(*salt_cols, match_col)
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Repartition by key so that deduplication and aggregation need no further shuffle.

    Returns DataFrames with disjoint keys, to be aggregated separately. Keys that would fill over a quarter of a
    partition go into a second DataFrame that is not repartitioned. The shuffle partition count bounds their number.
    """
    if is_broadcastable(df):
        return [df]
    spark = df.sparkSession
    min_rows = int(
        spark.conf.get(HOT_KEY_MIN_ROWS_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS))
    )
    with temporary():
        key_counts, metrics = checkpoint_with_metrics(
            df.groupBy(_key_hash(keys).alias("key")).count(), size=total("count")
        )
        rows_per_partition = max(
            min_rows,
            ceil(
                metrics["size"] / (REPARTITION_FACTOR * get_shuffle_partitions(spark))
            ),
            1,
        )
        hot = [
            row.key
            for row in key_counts.where(
                F.col("count") > max(min_rows, rows_per_partition // 4)
            ).collect()
        ]
    num_partitions = max(ceil(metrics["size"] / rows_per_partition), 1)
    if not hot:
        return [df.repartition(num_partitions, *keys)]
    return [
        df.where(~is_hot_key(keys, hot)).repartition(num_partitions, *keys),
        df.where(is_hot_key(keys, hot)),
    ]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cores before expensive per-row work. Larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    has_few_splits = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < num_cores * split_bytes / 2
    )
    return (
        df.repartition(num_cores)
        if has_few_splits and len(df.inputFiles()) < num_cores
        else df
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of the skewed side and replicate those of the other side for each salt value.

    The salt is a hash of the row and its partition ID, so even exact duplicates are distributed, and a retried
    task assigns the same salts.
    """
    num_salts = get_shuffle_partitions(skewed_df.sparkSession)
    hash_cols = [
        to_comparable(F.col(f"`{field.name}`"), field.dataType)
        for field in skewed_df.schema
    ]
    salt = F.when(
        is_hot_key(keys, hot),
        F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.lit(num_salts)),
    ).otherwise(0)
    max_salt = F.when(
        is_hot_key(_cast_keys_like(skewed_df, keys), hot) & ~_any_null(keys),
        num_salts - 1,
    ).otherwise(0)
    return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )


def _join_on_collated_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    like: DataFrame | None,
) -> DataFrame:
    """Match each distinct binary key by collation once, then join the rows on the binary keys, which can be salted."""
    binary_keys = {
        f"_{key}": to_comparable(F.col(key), left.schema[key].dataType) for key in keys
    }
    keyed_df = (left if like is None else like).withColumns(binary_keys)
    collated_keys = {
        key: F.col(f"_{key}").cast(left.schema[key].dataType) for key in keys
    }
    distinct_keys = keyed_df.select(*binary_keys).distinct()
    if not is_broadcastable(right):
        # With both sides checkpointed, Spark itself handles skewed keys on the right side.
        distinct_keys = checkpoint_to_disk(distinct_keys)
        right = checkpoint_to_disk(right)
    matches = checkpoint_to_disk(
        right.join(distinct_keys.withColumns(collated_keys), list(keys)).drop(*keys)
    )
    hot_right = (
        []
        if is_broadcastable(matches) or how not in ("inner", "left")
        else find_hot_keys(matches, list(binary_keys))
    )
    joined = skew_join(
        left.withColumns(binary_keys),
        matches,
        list(binary_keys),
        how,
        like=keyed_df,
        hot_right=hot_right,
    )
    return joined.select(*keys, *joined.drop(*keys, *binary_keys).columns)


def _cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the keys to their types in `df`, because equal integers of different widths hash differently."""
    return [F.col(key).try_cast(df.schema[key].dataType) for key in keys]


def _any_null(keys: Sequence[str]) -> Column:
    return F.greatest(F.lit(False), *[F.isnull(key) for key in keys])


def _key_hash(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
