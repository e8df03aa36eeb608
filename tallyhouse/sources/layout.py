"""Table partitioning schemes. Tables are read and rewritten at partition granularity."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

PARTITION_BYTES_SETTING = "spark.tallyhouse.partitionBytes"
DEFAULT_PARTITION_BYTES = 256 * 1024 * 1024
# Key ranges wrap around to the first partition after this many, unless the table's initial size requires more.
NUM_RANGES = 4096
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A partition spec: a date or integer SQL `expression` and, if known, the columns it references (`sources`).

    The default puts all rows in one partition.
    """

    column: str = "table_part"
    expression: str = "0"
    sources: Sequence[str] = field(default=(), compare=False)

    @classmethod
    def by_date(cls, column: str) -> "Layout":
        """Partition by a date column. Works best when changes are clustered in time."""
        return cls(column, f"`{column}`", [column])

    @classmethod
    def by_week(cls, column: str) -> "Layout":
        """Partition by the calendar week of a date column. Suits changes that affect data several weeks old."""
        return cls(
            f"{column}_week", f"date_sub(`{column}`, weekday(`{column}`))", [column]
        )

    @classmethod
    def by_range(cls, key: str, width: int, num_ranges: int = NUM_RANGES) -> "Layout":
        """Partition an integer key into ranges of `width` consecutive values, so that recent IDs are co-located."""
        return cls("key_range", f"pmod(`{key}` div {width}, {num_ranges})", [key])

    @classmethod
    def by_hash(cls, keys: Sequence[str], num_buckets: int) -> "Layout":
        """Hash-partition by `keys` into a fixed number of evenly sized buckets."""
        quoted_keys = ", ".join(f"`{key}`" for key in keys)
        return cls(
            "key_bucket", f"pmod(xxhash64({quoted_keys}), {num_buckets})", list(keys)
        )

    @classmethod
    def by_key(cls, df: DataFrame, keys: Sequence[str]) -> "Layout":
        """Choose a layout with partitions of roughly the configured size, assuming one row per distinct key in `df`.

        If the first key is an integer, use range partitioning with a width based on key density, so partition sizes
        stay stable as the table grows. Otherwise, use hash partitioning with enough buckets for the current data.
        """
        target_bytes = int(
            df.sparkSession.conf.get(
                PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)
            )
        )
        target_rows = max(target_bytes // df._jdf.schema().defaultSize(), 1)
        distinct_count = F.approx_count_distinct(F.xxhash64(*keys), 0.2)
        if not isinstance(df.schema[keys[0]].dataType, IntegralType):
            return cls.by_hash(
                keys, max(ceil(df.agg(distinct_count).first()[0] / target_rows), 1)
            )
        num_keys, quartiles = df.agg(
            distinct_count, F.percentile_approx(keys[0], [0.25, 0.75], 100)
        ).first()
        spacing = (
            max(2 * (quartiles[1] - quartiles[0]), 1) / num_keys if quartiles else 1
        )
        return cls.by_range(
            keys[0],
            min(ceil(target_rows * spacing), 2**62),
            max(NUM_RANGES, 2 * ceil(num_keys / target_rows)),
        )

    def follows(self, columns: Collection[str]) -> bool:
        """Return whether `columns` fully determine a row's partition."""
        return bool(self.sources) and set(self.sources) <= set(columns)

    def partition(self) -> Column:
        """Return the partition expression as a date or integer column."""
        return F.expr(self.expression)

    def holds_row(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in any of the named partitions."""
        return F.coalesce(self.partition().cast("string"), F.lit(NULL_PARTITION)).isin(
            *partitions
        )


def collect_partition_names(
    partition: Column, condition: Column | None = None
) -> Column:
    """Return an aggregate that collects the distinct partition names of all rows, or of those matching `condition`."""
    condition = F.lit(True) if condition is None else condition
    names = F.collect_set(F.when(condition, partition)).cast("array<string>")
    return F.when(
        F.max(condition & partition.isNull()), F.array_append(names, NULL_PARTITION)
    ).otherwise(names)
