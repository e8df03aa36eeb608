"""Predict the resource type of unlabelled build jobs for cost attribution."""

import logging
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_with_metrics
from tallyhouse.staging.jobs import deduplicate_jobs, job_date, get_label

log = logging.getLogger(__name__)

RESOURCE_TYPES = ("model", "test", "snapshot", "seed", "post_hook", "operation")
NUM_HASH_FEATURES = 2**14


def learn_missing_labels(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    train_before: date = date(2025, 3, 24),
) -> DataFrame:
    """Train on labelled jobs before `train_before` and predict `resource_type` for their principals' other jobs.

    The model is naive Bayes over tokens from each job's query and destination table. Its accuracy on later
    labelled jobs is saved to `predicted_type_accuracy`, along with a majority-class baseline.
    """
    known_type = F.when(
        get_label("resource_type").isin(*RESOURCE_TYPES), get_label("resource_type")
    )
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log"),
        "principal",
        known_type.alias("known_type"),
        (known_type.isNotNull() & (job_date() < train_before)).alias("trains"),
        _extract_terms().alias("terms"),
    )
    is_training = F.col("trains")
    jobs, class_counts = checkpoint_with_metrics(
        jobs,
        **{
            name: F.count_if(is_training & (F.col("known_type") == name))
            for name in RESOURCE_TYPES
        }
    )
    training_principals = jobs.where(is_training).select("principal").distinct()
    jobs_to_score = skew_join(
        jobs.where(~is_training), training_principals, ["principal"], "left_semi"
    )
    classes = [name for name in RESOURCE_TYPES if class_counts[name]]
    predictions = _classify(jobs.where(is_training), jobs_to_score, classes).select(
        "job_id", "known_type", "predicted_type"
    )

    dataset = Dataset(spark, warehouse)
    predictions = dataset.save("predicted_types", predictions)
    accuracy = predictions.agg(
        F.count("known_type").alias("jobs"),
        F.avg((F.col("known_type") == F.col("predicted_type")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(
            (F.col("known_type") == max(class_counts, key=class_counts.get)).cast("int")
        ).alias("baseline_accuracy"),
    )
    log.info(
        "types of later labelled jobs: %s",
        dataset.save("predicted_type_accuracy", accuracy).first(),
    )
    return predictions


def _extract_terms() -> Column:
    """Return a job's space-separated terms: query tokens, plus destination tokens prefixed with the statement type."""
    type_prefix = F.concat(F.coalesce("statement_type", F.lit("")), F.lit(">"))

    def tokenize(column: str) -> Column:
        return F.array_distinct(
            F.split(F.coalesce(column, F.lit("none")), "[^A-Za-z]++")
        )

    destination_tokens = F.transform(
        tokenize("destination_table"), lambda token: F.concat(type_prefix, token)
    )
    return F.concat_ws(" ", type_prefix, tokenize("query_text"), destination_tokens)


def _classify(
    training_jobs: DataFrame, jobs: DataFrame, classes: list[str]
) -> DataFrame:
    """Train a classifier and add `predicted_type` to `jobs`.

    Builds repeat their queries daily, so training examples are deduplicated and weighted by count.
    """
    if not classes:
        return jobs.withColumn("predicted_type", F.lit(RESOURCE_TYPES[0]))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )

    def with_features(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(df.withColumn("terms", F.split("terms", " ")))

    class_index = F.array_position(F.lit(classes), F.col("known_type")) - 1
    weighted_examples = training_jobs.groupBy(
        "terms", class_index.alias("label")
    ).count()
    model = NaiveBayes(smoothing=0.01, weightCol="count").fit(
        with_features(weighted_examples)
    )
    predictions = (
        model.setRawPredictionCol("")
        .setProbabilityCol("")
        .transform(with_features(jobs))
    )
    return predictions.withColumn(
        "predicted_type", F.get(F.lit(classes), F.col("prediction").cast("int"))
    )
