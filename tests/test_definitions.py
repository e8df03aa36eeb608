"""Check every job against its declared schema, unique key and reference SQL on sample, edge-case and empty inputs."""

import tomllib
from concurrent.futures import Future
from pathlib import Path

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.definitions import get_definition_sql
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    assert_same_rows,
    database,
    run_selected,
    settings,
)

RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, odd_dir) -> dict[str, Future]:
    def run_job(name: str) -> tuple[dict[str, str], list[tuple]]:
        df = JOBS[name](spark, data_dir)
        return dict(df.dtypes), df.collect()

    with settings(spark, FORCE_SKEW_JOIN_CONF if data_dir == odd_dir else {}):
        return run_selected(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_definition(outcomes, data_dir, empty_dir, name):
    dtypes, rows = outcomes[name].result()
    assert rows or data_dir == empty_dir, "the tables give this job nothing to do"
    if shape := RESULT_SHAPES.get(name):
        assert list(dtypes.items()) == [
            tuple(column.split()) for column in shape["columns"].split(",")
        ]
        assert len(
            {tuple(row[column] for column in shape["key"]) for row in rows}
        ) == len(rows)
    if sql := get_definition_sql(JOBS[name]):
        expected = database(data_dir).sql(sql)
        assert list(dtypes) == expected.columns
        assert_same_rows(rows, expected.fetchall())
