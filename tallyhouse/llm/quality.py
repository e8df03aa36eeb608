"""Quality rules with cutoffs calibrated on labelled texts to bound the false rejection rate.

With probability `confidence`, simultaneously across all strata, the combined rules reject at most
`max_false_rejection` of the good texts that pass the fixed base rules. The only assumption is that the labelled texts
are a random sample of their stratum.

- In a stratum with n good texts, the exact binomial test finds the largest k for which k or fewer rejections among n
  would be too unlikely if the true rate were above the limit. A Bonferroni correction is applied across strata.
- The m rules share that allowance: each cutoff must exceed the ((k + 1) div m)-th highest value of the good texts.
  By the theory of order statistics (Wilks, 1941; Tukey, 1947), any such cutoffs jointly satisfy the bound.
- Each rule uses the eligible cutoff that minimises classification errors on the labelled texts, or is disabled if no
  cutoff helps. The allowance is therefore an upper bound, used only where it helps to reject bad texts.

Strata with too few labels for any cutoff are pooled with null and unseen strata, and the guarantee applies to the
pool as a whole. If the pool is also too small, only the base rules apply to it. Everything runs as native Spark SQL.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import make_unique_column_name

# Each rule limits the ratio of two `quality_signals` counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "shouting": ("n_shouted", "n_words"),
    "stutter": ("n_stutters", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
}
# Ratios and cutoffs are quantized to integers on this scale, which bounds the number of levels per rule and stratum.
QUANTIZATION_LEVELS = 1000
# Gain for rejecting a bad text that already fails the base rules. Too small to ever outweigh a false rejection.
TIE_BREAKER = Decimal("1e-12")


@dataclass(frozen=True)
class QualityCutoffs:
    """Fitted cutoffs, with one row per stratum: `stratum` (null for the pool), `n_good`, `allowance`, and `cutoffs`.

    `cutoffs` maps each active rule to the lowest level it rejects, in thousandths. `allowance` is the k defined in the
    module docstring.
    """

    strata: DataFrame
    stratum_column: str
    signals_column: str

    @classmethod
    def fit(
        cls,
        signals_df: DataFrame,
        labels: DataFrame,
        stratum_column: str = "lang",
        signals_column: str = "signals",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
    ) -> "QualityCutoffs":
        """Fit cutoffs on all rows from `with_signals` whose `doc_id` has a `quality` of 1 or 0 in `labels`.

        Null ids and labels are ignored, an id with conflicting labels counts as bad, and rows are deduplicated by id.
        """
        if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
            raise ValueError(
                "the false rejection rate must be between 0 and 1, and the confidence from 0.5 to below 1"
            )
        holdout = materialize_rows(
            _build_holdout(signals_df, labels, stratum_column, signals_column)
        )
        stratum_counts = materialize_rows(
            holdout.groupBy("stratum").agg(F.count_if("good").alias("n_good"))
        )
        alpha = (1 - confidence) / (
            stratum_counts.where("stratum IS NOT NULL").count() + 1
        )
        has_enough_labels = F.col("n_good") >= _min_required_labels(
            max_false_rejection, alpha
        )
        groups = stratum_counts.select(
            "stratum",
            "n_good",
            F.when(has_enough_labels, F.col("stratum")).alias("group"),
        )

        allowances = groups.groupBy("group").agg(F.sum("n_good").alias("n_good"))
        allowances = allowances.withColumn(
            "allowance", binomial_allowance(F.col("n_good"), max_false_rejection, alpha)
        )
        grouped = skew_join(
            holdout, groups.select("stratum", "group"), ["stratum"], "left"
        )
        strata = _select_best_cutoffs(
            grouped, materialize_rows(allowances)
        ).withColumnRenamed("group", "stratum")
        return cls(materialize_rows(strata), stratum_column, signals_column)

    def judge(self, signals_df: DataFrame, column: str = "failed_rules") -> DataFrame:
        """Add or replace `column` with the names of the rules that each row fails, including `base`.

        A row passes if the array is empty. Rows are evaluated independently, and a null or empty text fails `base`.
        """
        signals = F.col(self.signals_column)
        join_key = make_unique_column_name(signals_df, column)
        cutoffs_column = make_unique_column_name(signals_df, join_key)
        pooled_row = self.strata.where("stratum IS NULL").first()
        stratum_cutoffs = (
            self.strata.where("stratum IS NOT NULL")
            .select("stratum", "cutoffs")
            .toDF(join_key, cutoffs_column)
        )
        joined = skew_join(
            signals_df.withColumn(join_key, F.col(self.stratum_column).cast("string")),
            stratum_cutoffs,
            [join_key],
            "left",
        )

        def check_rule(rule: str) -> Column:
            pooled_cutoff = F.lit(pooled_row.cutoffs.get(rule) if pooled_row else None)
            cutoff = F.when(F.isnull(cutoffs_column), pooled_cutoff).otherwise(
                F.try_element_at(cutoffs_column, F.lit(rule))
            )
            return F.when(_quantize_signal(signals, rule) >= cutoff, rule)

        failed_rules = F.array_compact(
            F.array(F.when(signals["base_failed"], "base"), *map(check_rule, RULES))
        )
        return joined.withColumn(column, failed_rules).drop(join_key, cutoffs_column)

    def drop_rejected(self, signals_df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, without the signals column."""
        column = make_unique_column_name(signals_df)
        return (
            self.judge(signals_df, column)
            .where(F.size(column) == 0)
            .drop(column, self.signals_column)
        )


def binomial_allowance(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1. Terms are computed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        next_log_term = (
            acc["log_term"]
            + F.log((trials - k) / (k + 1))
            + math.log(rate / (1 - rate))
        )
        allowance = F.when(cdf <= alpha, k).otherwise(acc["allowance"])
        return F.struct(
            next_log_term.alias("log_term"),
            cdf.alias("total"),
            allowance.alias("allowance"),
        )

    no_allowance = F.lit(-1).cast("long").alias("allowance")
    initial_state = F.struct(
        (trials * math.log1p(-rate)).alias("log_term"),
        F.lit(0.0).alias("total"),
        no_allowance,
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial_state, add_term
    )["allowance"]


def _min_required_labels(rate: float, alpha: float) -> int:
    """Return the number of good texts needed to allow every rule a cutoff just above their highest value."""

    def binomial_cdf(trials: int) -> float:
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(len(RULES))
        )

    return next(trials for trials in count(len(RULES)) if binomial_cdf(trials) <= alpha)


def _quantize_signal(signals: Column, rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.least(
        F.floor(
            QUANTIZATION_LEVELS
            * signals[numerator]
            / F.greatest(signals[denominator], F.lit(1))
        ),
        F.lit(QUANTIZATION_LEVELS),
    )


def _build_holdout(
    signals_df: DataFrame, labels: DataFrame, stratum_column: str, signals_column: str
) -> DataFrame:
    """Join signals to labels, excluding good texts that fail the base rules, as they are rejected at any cutoff."""
    features = F.struct(
        F.col(stratum_column).cast("string").alias("stratum"),
        F.col(signals_column).alias("signals"),
    )
    doc_features = (
        signals_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(features).alias("text"))
    )
    quality = F.col("quality").cast("int")
    doc_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(quality) == 1).alias("good"))
    )
    return (
        doc_features.join(doc_labels, "doc_id")
        .select("text.*", "good")
        .where("NOT (good AND signals.base_failed)")
    )


def _select_best_cutoffs(holdout: DataFrame, allowances: DataFrame) -> DataFrame:
    levels = F.create_map(
        *[
            expr
            for rule in RULES
            for expr in (F.lit(rule), _quantize_signal(F.col("signals"), rule))
        ]
    )
    rejection_gain = (
        F.when(F.col("good"), -1)
        .when(F.col("signals.base_failed"), TIE_BREAKER)
        .otherwise(1)
        .alias("worth")
    )
    histogram = (
        holdout.select(
            F.col("group").alias("own_group"),
            "good",
            rejection_gain,
            F.explode(levels).alias("rule", "level"),
        )
        .groupBy("own_group", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.sum("worth").alias("worth"))
    )
    level_window = Window.partitionBy("own_group", "rule").orderBy(F.desc("level"))
    false_rejections = F.sum("good").over(level_window)
    cumulative_gain = F.sum("worth").over(level_window)
    midpoint = F.floor((F.col("level") + F.lead("level").over(level_window) + 1) / 2)
    candidates = histogram.withColumns(
        {"lost": false_rejections, "gain": cumulative_gain, "cutoff": midpoint}
    )

    within_allowance = F.col("lost") < F.floor((F.col("allowance") + 1) / len(RULES))
    best_cutoff = F.max(
        F.when(within_allowance & (F.col("gain") > 0), F.struct("gain", "cutoff"))
    )["cutoff"]
    active_cutoffs = F.collect_list(
        F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    )
    return (
        candidates.join(allowances, F.col("own_group").eqNullSafe(F.col("group")))
        .groupBy(*allowances.columns, "rule")
        .agg(best_cutoff.alias("cutoff"))
        .groupBy(*allowances.columns)
        .agg(F.map_from_entries(active_cutoffs).alias("cutoffs"))
    )
