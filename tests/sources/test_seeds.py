"""Tests for loading seed files. All files, including the malformed one, are synthetic."""

from datetime import date

import pytest

from tallyhouse.plans.builds import seed_and_build, seed_load
from tallyhouse.sources.text_lines import read_lines
from tests.support import collect_sorted, settings

BILLING_HEADER = "invoice_ref,account_ref,amount_cents,booked_on"
FILES = {
    "north/crm.csv": 'account_ref,account_name,segment,opened_on\r\nA1,"Ash, Jr",Startup,\r\n',
    "north/billing.csv": f"{BILLING_HEADER}\ni1,a1,5,2025-03-01\n\ni1,a1,7,2025-03-01\n",
    "south/billing.csv": f"{BILLING_HEADER}\ni2,a1,5,2025-03-01\ni3,a1,five,2025-03-01",
}


@pytest.fixture
def seed_dir(tmp_path) -> str:
    for name, text in FILES.items():
        path = tmp_path / "seeds" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "seeds")


def test_whole_file_is_loaded_or_quarantined_and_reload_is_idempotent(
    spark, dataset, empty_dir, seed_dir
):
    for _ in range(2):
        seed_load(spark, empty_dir, dataset.path, seed_dir=seed_dir)
    assert collect_sorted(dataset.read("seed_crm"), "account_name", "opened_on") == [
        ("Ash, Jr", None)
    ]
    assert collect_sorted(dataset.read("seed_billing"), "line_no", "amount_cents") == [
        (2, 5),
        (4, 7),
    ]
    assert collect_sorted(
        dataset.read("seed_quarantine"), "line_no", "reason", "fault"
    ) == [
        (1, "bad_rows", None),
        (2, "bad_rows", None),
        (3, "bad_rows", "bad_amount_cents"),
    ]


def test_builds_mart_from_seeds_and_rebuild_adds_no_snapshot_version(
    spark, dataset, empty_dir, seed_dir
):
    for capture in (False, True):
        mart_df = seed_and_build(
            spark, empty_dir, dataset.path, seed_dir=seed_dir, capture=capture
        )
    assert collect_sorted(mart_df) == [("Startup", date(2025, 3, 1), 1, 7)]
    assert collect_sorted(
        dataset.read("snap_seeded_accounts"), "account_ref", "is_current"
    ) == [("A1", True)]
    assert dataset.read("meta_invocations").count() == 1
    assert (
        collect_sorted(dataset.read("meta_test_results"), "status") == [("pass",)] * 5
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, any_size):
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_sorted(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert lines == [(number, str(number)) for number in range(1, 3001)]
