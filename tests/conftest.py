import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.schemas import SCHEMAS
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import FORCE_SKEW_JOIN_CONF, settings, write_inputs

# Each example runs a Spark query, so tests batch a list of values into one example.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        cores=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.retainedJobs": "5000",
            "spark.ui.retainedStages": "10000",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return {name: getattr(EdgeCaseRowGenerator(), name)() for name in SCHEMAS}


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        yield


@pytest.fixture(params=[{}, FORCE_SKEW_JOIN_CONF], ids=["small", "large"])
def any_size(spark, request) -> Iterator[None]:
    """Run a test twice to cover both the small-input and large-input code paths."""
    with settings(spark, request.param):
        yield
