"""Estimate the nightly account change rate from a sample whose size is independent of the account count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.ordered import OrderedGroups, previous_row
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import union_all
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_with_metrics
from tallyhouse.staging.accounts import ATTRIBUTES, deliveries

MISS_PROBABILITY = 1e-6
SAMPLE_MARGIN = 1.5
SAMPLE_GROWTH = 8


def approx_change_rate(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Estimate the fraction of common accounts that changed between each pair of consecutive nightly extracts.

    Accounts are sampled by a hash of their ID, so both extracts use the same accounts and reruns are deterministic.
    Hoeffding's bound gives the number of common accounts needed to stay within `tolerance`. Pairs with too few
    are retried with larger samples, eventually falling back to all accounts.
    """
    extracts = read_input(spark, data_dir, "crm_accounts")
    min_sample_size = math.ceil(math.log(2 / MISS_PROBABILITY) / (2 * tolerance**2))
    extract_counts, metrics = checkpoint_with_metrics(
        extracts.groupBy("extracted_at").count(), largest=F.max("count")
    )
    ordered = OrderedGroups.of(extract_counts, [], ["extracted_at"]).with_columns(
        before=previous_row("extracted_at")
    )
    pending_pairs = ordered.rows.select(
        "extracted_at", F.col("before.extracted_at").alias("previous_at")
    ).dropna()

    fraction = SAMPLE_MARGIN * min_sample_size / (metrics["largest"] or 1)
    results = []
    while fraction < 1:
        has_enough_samples = F.col("common") >= min_sample_size
        change_counts, metrics = checkpoint_with_metrics(
            _compare_nightly_extracts(
                extracts.where(_in_sample(fraction)), pending_pairs
            ),
            short=F.count_if(~has_enough_samples),
        )
        results.append(change_counts.where(has_enough_samples))
        if not metrics["short"]:
            break
        pending_pairs = change_counts.where(~has_enough_samples).select(
            "extracted_at", "previous_at"
        )
        pending_timestamps = pending_pairs.select(
            F.explode(F.array("extracted_at", "previous_at")).alias("extracted_at")
        )
        extracts = skew_join(
            extracts, pending_timestamps, ["extracted_at"], "left_semi"
        )
        fraction *= SAMPLE_GROWTH
    else:
        results.append(_compare_nightly_extracts(extracts, pending_pairs))
    return union_all(results).select(
        "extracted_at",
        "previous_at",
        safe_divide("changed", "common").alias("change_rate"),
    )


def _in_sample(fraction: float) -> Column:
    return F.shiftrightunsigned(F.xxhash64("account_id"), 1) < int(fraction * 2**63)


def _compare_nightly_extracts(extracts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the accounts each pair of extracts has in `common`, and how many of them `changed`."""
    account_window = Window.partitionBy("account_id").orderBy("extracted_at")
    attributes = F.struct(*ATTRIBUTES)
    counts = (
        deliveries(extracts)
        .select(
            "extracted_at",
            F.lag("extracted_at").over(account_window).alias("previous_at"),
            F.lag(attributes).over(account_window).eqNullSafe(attributes).alias("same"),
        )
        .groupBy("extracted_at", "previous_at")
        .agg(F.count("*").alias("common"), F.count_if(~F.col("same")).alias("changed"))
    )
    return pairs.join(counts, ["extracted_at", "previous_at"], "left").fillna(0)
