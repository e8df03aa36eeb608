from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.calendar import RunCalendar, with_effective_run
from tallyhouse.operators.history import as_of, update_snapshot
from tallyhouse.sources.table import SchemaChangedError
from tests.support import list_data_files, create_df, collect_sorted

EXTRACT_TIMES = {day: datetime(2025, 3, day, 2) for day in range(1, 7)}


def apply(table, *rows, runs=None):
    extracts_df = create_df(
        table.spark, "night timestamp_ntz, id int, city string", *rows
    )
    return update_snapshot(table, extracts_df, ["id"], "night", runs)


@pytest.fixture
def history(dataset):
    table = dataset.table("history")
    apply(
        table,
        (EXTRACT_TIMES[1], 1, "Oslo"),
        (EXTRACT_TIMES[1], 2, None),
        (EXTRACT_TIMES[2], 1, "OSLO"),
    )
    return table


def test_changed_or_missing_rows_close_versions_without_rewriting_closed_ones(
    history, any_size
):
    closed_version_files = list_data_files(history, "-*")
    apply(
        history,
        (EXTRACT_TIMES[4], 1, "OSLO"),
        (EXTRACT_TIMES[4], 2, None),
        (EXTRACT_TIMES[5], 2, None),
    )
    assert collect_sorted(
        history.read(), "id", "valid_from", "valid_to", "is_current", "city"
    ) == [
        (1, EXTRACT_TIMES[1], EXTRACT_TIMES[2], False, "Oslo"),
        (1, EXTRACT_TIMES[2], EXTRACT_TIMES[5], False, "OSLO"),
        (2, EXTRACT_TIMES[1], EXTRACT_TIMES[2], False, None),
        (2, EXTRACT_TIMES[4], None, True, None),
    ]
    assert closed_version_files and closed_version_files < list_data_files(
        history, "-*"
    )


def test_rerun_is_idempotent(history):
    apply(history, (EXTRACT_TIMES[2], 1, "OSLO"))
    assert history.version == 1


def test_completing_partial_run_reopens_versions_it_closed(history):
    apply(history, (EXTRACT_TIMES[2], 1, "OSLO"), (EXTRACT_TIMES[2], 2, None))
    assert collect_sorted(history.read(), "id", "valid_to") == [
        (1, None),
        (1, EXTRACT_TIMES[2]),
        (2, None),
    ]


def test_rejects_backfill_when_previously_loaded_rows_are_missing(history):
    with pytest.raises(ValueError, match="are gone"):
        apply(history, (EXTRACT_TIMES[1], 3, "Bern"), (EXTRACT_TIMES[2], 1, "OSLO"))
    assert history.read().count() == 3


def test_empty_extract_closes_all_versions(spark, history):
    apply(history, runs=create_df(spark, "night timestamp_ntz", (EXTRACT_TIMES[3],)))
    assert collect_sorted(history.read(), "valid_to") == [
        (EXTRACT_TIMES[2],),
        (EXTRACT_TIMES[2],),
        (EXTRACT_TIMES[3],),
    ]


def test_rejects_duplicate_key_within_extract(history):
    with pytest.raises(SparkRuntimeException, match="key twice"):
        apply(history, (EXTRACT_TIMES[3], 1, "Rome"), (EXTRACT_TIMES[3], 1, "Bern"))


def test_new_column_requires_full_refresh(spark, history):
    with pytest.raises(SchemaChangedError, match="town"):
        update_snapshot(
            history,
            create_df(spark, "night timestamp_ntz, id int, city string, town string"),
            ["id"],
            "night",
        )


def test_as_of_includes_valid_from_and_excludes_valid_to(history):
    versions = collect_sorted(
        as_of(
            history.read(), [datetime(2025, 3, 1), EXTRACT_TIMES[1], EXTRACT_TIMES[2]]
        ),
        "as_of",
        "id",
        "city",
    )
    assert versions == [
        (EXTRACT_TIMES[1], 1, "Oslo"),
        (EXTRACT_TIMES[1], 2, None),
        (EXTRACT_TIMES[2], 1, "OSLO"),
    ]


def test_effective_run_is_latest_at_or_before_timestamp(spark, any_size):
    noon = datetime(2025, 3, 2, 12)
    calendar = RunCalendar.of(
        create_df(
            spark,
            "run timestamp_ntz",
            (EXTRACT_TIMES[2],),
            (noon,),
            (EXTRACT_TIMES[5],),
        ),
        "run",
    )
    expected = [
        (None, None),
        (EXTRACT_TIMES[1], None),
        (EXTRACT_TIMES[2], EXTRACT_TIMES[2]),
        (EXTRACT_TIMES[4], noon),
        (datetime(2025, 3, 5, 1), noon),
        (datetime(2026, 1, 1), EXTRACT_TIMES[5]),
    ]
    timestamps_df = create_df(
        spark, "at timestamp_ntz", *[(timestamp,) for timestamp, _ in expected]
    )
    assert collect_sorted(with_effective_run(timestamps_df, "at", calendar)) == expected
