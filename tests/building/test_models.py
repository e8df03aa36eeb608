from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.strategies import Incremental, Rebuild, Strategy, View
from tallyhouse.operators.changes import WriteReport
from tallyhouse.operators.contracts import Contract, ContractViolation
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.plans.builds import daily, seeded
from tallyhouse.plans.quality.contract_checks import try_build_candidates
from tests.support import create_df, collect_sorted

MODEL_WITH_CONTRACT = Model("numbers", contract=Contract("id bigint", not_null=["id"]))


def test_view_stores_no_data_and_can_be_replaced_by_table(spark, dataset):
    materialize(dataset, Model("numbers", View()), spark.range(2))
    assert (dataset.read("numbers").count(), dataset.table("numbers").exists) == (
        2,
        False,
    )
    materialize(dataset, Model("numbers"), spark.range(3))
    assert dataset.read("numbers").count() == 3


def test_contract_violation_preserves_existing_table(spark, dataset):
    materialize(dataset, MODEL_WITH_CONTRACT, spark.range(1))
    with pytest.raises(ContractViolation):
        materialize(
            dataset,
            MODEL_WITH_CONTRACT,
            create_df(spark, "id bigint", (5,), (None,)),
            full_refresh=True,
        )
    assert collect_sorted(dataset.read("numbers")) == [(0,)]


def test_contract_validates_target_table_not_input(spark, dataset):
    strategy = Incremental(
        MergeSpec(["id"], run_column="run", updated_column="updated")
    )
    model = Model(
        "cities",
        strategy,
        contract=Contract("updated int, id int, city string", not_null=["city"]),
    )
    schema = "run int, id int, city string"
    with pytest.raises(ContractViolation) as exc_info:
        materialize(
            dataset,
            replace(model, contract=Contract(schema)),
            create_df(spark, schema, (1, 1, "Oslo")),
        )
    assert (
        exc_info.value.faults.missing_columns,
        exc_info.value.faults.extra_columns,
    ) == (("run",), ("updated",))

    materialize(dataset, model, create_df(spark, schema, (1, 1, None), (2, 1, "Oslo")))
    with pytest.raises(ContractViolation):
        materialize(
            dataset, model, create_df(spark, schema, (3, 1, "Bern"), (3, 2, None))
        )
    assert collect_sorted(dataset.read("cities")) == [(2, 1, "Oslo")]


@pytest.mark.parametrize(
    "strategy", [Rebuild(), Incremental(MergeSpec(["id"]))], ids=["rebuilt", "merged"]
)
def test_model_with_contract_is_evaluated_once_per_run(
    spark, dataset, as_if_large, strategy
):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        return batches

    for run_count in (1, 2):
        df = spark.range(5, numPartitions=1).mapInArrow(count_evaluations, "id bigint")
        materialize(dataset, replace(MODEL_WITH_CONTRACT, strategy=strategy), df)
        assert evaluation_count.value == run_count


@pytest.mark.parametrize("project", [daily, seeded], ids=["daily", "seeded"])
def test_all_built_tables_satisfy_their_contracts(spark, dataset, odd_dir, project):
    (daily.daily_warehouse_build if project is daily else seeded.seed_and_build)(
        spark, odd_dir, dataset.path
    )
    models = [model for model in vars(project).values() if isinstance(model, Model)]
    assert len(models) == 4 and not any(
        model.contract.faults(dataset.read(model.name)) for model in models
    )


def test_reports_validation_result_for_each_candidate(spark, dataset):
    results = try_build_candidates(
        dataset,
        MODEL_WITH_CONTRACT,
        {"fit": spark.range(2), "unfit": create_df(spark, "id int", (None,))},
    )
    assert collect_sorted(results) == [
        ("fit", 0, 0, 0, 0, True, 2),
        ("unfit", 0, 0, 1, 1, False, 0),
    ]


def test_collation_change_requires_full_refresh(spark, dataset):
    case_sensitive_model = Model("cities", Incremental(MergeSpec(["id"])))
    case_insensitive_model = replace(case_sensitive_model, ignore_case=["city"])
    df = create_df(spark, "id int, city string", (1, "Oslo"), (2, "OSLO"))

    def collect_matching_cities():
        return collect_sorted(
            dataset.read("cities").where(F.col("city") == "Oslo"), "city"
        )

    materialize(dataset, case_sensitive_model, df)
    assert materialize(dataset, case_insensitive_model, df).awaiting_full_refresh == (
        "city",
    )
    assert collect_matching_cities() == [("Oslo",)]
    assert (
        materialize(
            dataset, case_insensitive_model, df, full_refresh=True
        ).awaiting_full_refresh
        == ()
    )
    assert collect_matching_cities() == [("OSLO",), ("Oslo",)]


def test_supports_custom_strategy(spark, dataset):
    class AppendOnly(Strategy):
        name = "append"

        def write(self, table, df):
            return WriteReport(inserted=table.append(df))

    for _ in range(2):
        materialize(dataset, Model("numbers", AppendOnly()), spark.range(1))
    assert collect_sorted(dataset.read("numbers")) == [(0,), (0,)]
