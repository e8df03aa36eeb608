"""Test that sketches and samples stay within their error bounds and that models beat baselines on held-out jobs."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import estimates
from tallyhouse.plans.estimates.missing_labels import RESOURCE_TYPES
from tallyhouse.plans.estimates.slot_cost import SlotCostModel
from tests.support import database, create_df, collect_sorted, write_inputs

TRAINING_END = datetime(2025, 3, 24)

CHANGE_RATES_SQL = """
    WITH delivered AS (
        SELECT *, dense_rank() OVER (ORDER BY extracted_at) AS night,
               (account_name, email, city, segment, score, tags) AS state
        FROM crm_accounts
        QUALIFY row_number() OVER (PARTITION BY extracted_at, account_id ORDER BY row_id DESC) = 1
    )
    SELECT new.extracted_at, avg((new.state IS DISTINCT FROM old.state)::INT) FILTER (old.night IS NOT NULL)
    FROM delivered new LEFT JOIN delivered old ON old.account_id = new.account_id AND old.night = new.night - 1
    WHERE new.night > 1
    GROUP BY ALL"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_jobs(data_dir: str) -> list[dict]:
    jobs = {
        job["job_id"]: job
        for job in pq.read_table(f"{data_dir}/job_log.parquet").to_pylist()
    }
    for job in jobs.values():
        job["labels"] = {
            entry["key"]: entry["value"]
            for entry in reversed(job["labels"] or [])
            if entry
        }
    return list(jobs.values())


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for job in read_jobs(data_dir):
        labels = [job["labels"].get(key) for key in ("project", "resource_type")]
        if job["slot_ms"] is not None:
            groups[
                tuple("(unlabelled)" if label is None else label for label in labels)
            ].append(job["slot_ms"])

    rows = estimates.approx_cost_percentiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row.project, row.resource_type])
        assert (row.jobs, row.max_slot_ms) == (len(values), values[-1])
        tolerance = 0.005 * row.jobs + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * row.jobs
                <= bisect_right(values, value) + tolerance
            )


def test_approx_reader_counts_are_within_ten_percent(spark, data_dir):
    jobs_by_table = defaultdict(list)
    for job in read_jobs(data_dir):
        for table_name in set(job["referenced_tables"] or []) - {None}:
            jobs_by_table[table_name].append(job)

    rows = estimates.approx_table_readers(spark, data_dir).collect()
    assert len(rows) == len(jobs_by_table)
    for row in rows:
        assert row.last_read_at == max(
            job["created_at"] for job in jobs_by_table[row.table_name]
        )
        for estimate, column in (
            (row.principals, "principal"),
            (row.queries, "query_text"),
        ):
            assert estimate == pytest.approx(
                len({job[column] for job in jobs_by_table[row.table_name]} - {None}),
                rel=0.1,
            )


def test_reports_all_frequent_query_patterns_and_excludes_rare_ones(spark, data_dir):
    queries = [
        job["query_text"]
        for job in read_jobs(data_dir)
        if job["query_text"] is not None
    ]
    exact_counts = Counter(
        re.sub("[0-9]+", "?", re.sub("'[^']*'", "?", query)) for query in queries
    )

    approx_counts = dict(
        collect_sorted(estimates.approx_frequent_queries(spark, data_dir))
    )
    assert approx_counts.keys() >= {
        pattern
        for pattern, count in exact_counts.items()
        if count >= 0.005 * len(queries)
    }
    for pattern, estimate in approx_counts.items():
        assert exact_counts[pattern] >= 0.004 * len(queries)
        assert estimate == pytest.approx(
            exact_counts[pattern], abs=0.001 * len(queries)
        )


def test_change_rates_are_exact_for_small_inputs(spark, data_dir):
    rates = dict(
        collect_sorted(
            estimates.approx_change_rate(spark, data_dir), "extracted_at", "change_rate"
        )
    )
    assert rates == pytest.approx(
        dict(database(data_dir).sql(CHANGE_RATES_SQL).fetchall())
    )


def test_change_rates_are_within_tolerance_for_large_extracts_even_with_low_overlap(
    spark, tmp_path
):
    """The second, third and fourth extracts share all, 50 and none of their accounts with the previous extract."""
    spark.range(4 * 240_000).selectExpr(
        "id AS row_id", "int(id / 240000) AS night"
    ).selectExpr(
        "row_id",
        "make_timestamp_ntz(2025, 3, 1 + night, 2, 0, 0) AS extracted_at",
        "row_id % 240000 + array(0, 0, 239950, 900000)[night] AS account_id",
        "if(pmod(hash(row_id), 4) = 0, 'Oslo', 'Bern') AS city",
        *[f"string(null) AS {name}" for name in ("account_name", "email", "segment")],
        "double(null) AS score",
        "array('a') AS tags",
    ).write.parquet(
        str(tmp_path / "crm_accounts.parquet")
    )

    exact_rates = dict(database(tmp_path).sql(CHANGE_RATES_SQL).fetchall())
    rates = dict(
        collect_sorted(
            estimates.approx_change_rate(spark, str(tmp_path)),
            "extracted_at",
            "change_rate",
        )
    )
    assert rates == pytest.approx(exact_rates, abs=0.01)
    assert rates != exact_rates


@pytest.mark.parametrize(
    ("daily_bytes", "forecast"),
    [([5], [5, 5]), ([1, 3, 5], [7, 9]), ([10**15 + 1, 0, 10**15 + 1, 0], [0, 0])],
    ids=["one day", "rising", "reaching zero"],
)
def test_forecasts_are_exact(spark, tmp_path, daily_bytes, forecast):
    labels = [{"key": "project", "value": "shop"}]
    jobs = [
        {
            "job_id": day,
            "created_at": datetime(2025, 3, day),
            "labels": labels,
            "bytes_billed": bytes_billed,
        }
        for day, bytes_billed in enumerate(daily_bytes, 1)
    ]
    rows = collect_sorted(
        estimates.learn_cost_forecast(
            spark, write_inputs(tmp_path, job_log=jobs), horizon_days=2
        )
    )
    assert [row[-1] for row in rows] == forecast


def test_slot_cost_model_has_at_most_half_the_error_of_mean_baseline(
    spark, sample_dir, dataset
):
    jobs_with_metrics = [
        job
        for job in read_jobs(sample_dir)
        if None not in (job["slot_ms"], job["bytes_processed"])
    ]
    baseline = fmean(
        math.log1p(job["slot_ms"])
        for job in jobs_with_metrics
        if job["created_at"] < TRAINING_END
    )

    predictions = collect_sorted(
        estimates.learn_slot_cost(spark, sample_dir, dataset.path)
    )
    assert [row[0] for row in predictions] == sorted(
        job["job_id"] for job in jobs_with_metrics if job["created_at"] >= TRAINING_END
    )
    log_mae = fmean(
        abs(math.log1p(actual) - math.log1p(predicted))
        for _, actual, predicted in predictions
    )
    assert (
        log_mae
        <= fmean(abs(math.log1p(actual) - baseline) for _, actual, _ in predictions) / 2
    )
    assert dataset.read("slot_cost_errors").first().error == pytest.approx(log_mae)
    assert collect_sorted(estimates.learn_slot_cost(spark, sample_dir)) == predictions


def test_slot_cost_model_fits_regression_per_statement_type(spark):
    schema = "statement_type string, cache_hit boolean, bytes_processed bigint, slot_ms bigint"
    sizes = [10**power for power in range(5, 10)] * 4
    jobs_df = create_df(
        spark,
        schema,
        *[(f"kind {n}", False, size, size * n) for n in range(1, 60) for size in sizes],
    )
    for actual, predicted in collect_sorted(
        SlotCostModel.fit(jobs_df).predict(jobs_df), "slot_ms", "predicted_slot_ms"
    ):
        assert predicted == pytest.approx(actual, rel=0.15)


def test_label_classifier_has_at_most_one_third_the_errors_of_majority_baseline(
    spark, sample_dir
):
    training_labels = [
        job["labels"].get("resource_type")
        for job in read_jobs(sample_dir)
        if job["created_at"] < TRAINING_END
    ]
    majority_class = max(RESOURCE_TYPES, key=training_labels.count)

    predictions = collect_sorted(estimates.learn_missing_labels(spark, sample_dir))
    labelled = [(actual, predicted) for _, actual, predicted in predictions if actual]
    error_count = sum(actual != predicted for actual, predicted in labelled)
    assert (
        labelled
        and error_count <= sum(actual != majority_class for actual, _ in labelled) / 3
    )
    assert (
        collect_sorted(estimates.learn_missing_labels(spark, sample_dir)) == predictions
    )


def test_predictions_are_valid_for_edge_case_jobs(spark, odd_dir):
    assert all(
        0 <= row.predicted_slot_ms < math.inf
        for row in estimates.learn_slot_cost(spark, odd_dir).collect()
    )
    assert all(
        row.predicted_type in RESOURCE_TYPES
        for row in estimates.learn_missing_labels(spark, odd_dir).collect()
    )
