"""Synthetic shop dataset, small enough to compute every job's expected result by hand."""

import json
from datetime import date, datetime

LARGE_BYTE_COUNT = 30_000_000_000
HOUR_MS = 3_600_000


def march_date(day: int) -> date:
    return date(2025, 3, day)


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def rows(columns: str, *values: tuple, **shared) -> list[dict]:
    """Build row dicts from column names and value tuples. Omitted trailing values load as nulls."""
    return [shared | dict(zip(columns.split(), row)) for row in values]


FIRST = march_datetime(9, 2)
SECOND = march_datetime(20, 2)
THIRD = march_datetime(30, 2)
SEARCH_JOB_FIELDS = {
    "principal": "analyst",
    "statement_type": "SELECT",
    "query_text": "SELECT 1 WHERE UPPER( t.City ) = 'X'",
}


def _make_job_row(
    job_id: int, created_at: datetime, node_labels: str | None, cost: tuple, **overrides
) -> dict:
    label_values = (
        ("builder", "shop", "prod", *node_labels.split()) if node_labels else ()
    )
    labels = rows(
        "key value",
        *zip(("app", "project", "env", "resource_type", "model_name"), label_values),
    )
    timestamps = {"created_at": created_at, "exported_at": created_at}
    return (
        rows(
            "bytes_billed slot_ms",
            cost,
            job_id=job_id,
            labels=labels,
            principal="builder",
            **timestamps,
        )[0]
        | overrides
    )


def _make_column_definitions(*columns: tuple) -> list[dict]:
    return rows("name data_type collation_name", *columns)


def _make_line_rows(name_column: str, **files: list) -> list[dict]:
    numbered_lines = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows(f"{name_column} line_no line", *numbered_lines)


def _make_event_json(event_type: str, fields: dict) -> str:
    return json.dumps({"Event": f"SparkListener{event_type}"} | fields)


TABLES = {
    "crm_accounts": rows(
        "row_id extracted_at account_id account_name email city segment score",
        (1, FIRST, 1, "Ash", "a@x", "Vélmonde", "Startup", 1.0),
        (2, FIRST, 2, "birch", "b@x", "GROSSHALLIN", "Enterprise", 1.0),
        (3, FIRST, 3, "Cedar", "c@x", "Oslo", "Public", 1.0),
        (4, SECOND, 1, "Ash", "a@x", "Vélmonde", "Startup", 2.0),
        (5, SECOND, 2, "birch", "b@x", "GROSSHALLIN", "Enterprise", 1.0),
        (6, SECOND, None, None, None, "Oslo", "Public"),
        (7, THIRD, 1, "Ash", "a@x", "Oslo", "Startup", 2.0),
        *[(8, THIRD, 1, "Ash", "a@x", "Oslo", "startup", 2.0)] * 2,
        (9, THIRD, 4, "Äsh", "A@X", "Oslo", None, 1.0),
    ),
    "billing_changes": rows(
        "change_id invoice_id is_deleted account_id payer_email status amount_cents booked_on changed_at received_at",
        (
            1,
            1,
            False,
            1,
            "A@x",
            "open",
            100,
            march_date(10),
            march_datetime(10),
            march_datetime(10),
        ),
        *[
            (
                2,
                1,
                False,
                1,
                "A@x",
                "paid",
                100,
                march_date(10),
                march_datetime(21),
                march_datetime(21),
            )
        ]
        * 2,
        (
            3,
            1,
            False,
            1,
            "A@x",
            "paid",
            100,
            march_date(10),
            march_datetime(22),
            march_datetime(22),
        ),
        (
            4,
            2,
            False,
            3,
            "z@x",
            "open",
            50,
            march_date(21),
            march_datetime(21),
            march_datetime(29),
        ),
        (
            5,
            2,
            False,
            3,
            "z@x",
            "lost",
            70,
            march_date(21),
            march_datetime(23),
            march_datetime(28),
        ),
        (
            6,
            3,
            False,
            9,
            None,
            "open",
            None,
            march_date(22),
            march_datetime(22),
            march_datetime(22),
        ),
        (
            7,
            3,
            True,
            9,
            None,
            "open",
            None,
            march_date(22),
            march_datetime(30),
            march_datetime(30),
        ),
        (
            8,
            4,
            False,
            2,
            None,
            "open",
            5,
            march_date(22),
            march_datetime(25),
            march_datetime(25),
        ),
        line_no=1,
    ),
    "project_nodes": rows(
        """node_id model_name resource_type strategy table_name depends_on
        contract_enforced declared_columns built_columns""",
        (
            *("base", "base", "model", "merge", "t.base", [], True),
            _make_column_definitions(("id", "INT"), ("city", "STRING", "und:ci")),
            _make_column_definitions(
                ("id", "int"), ("city", "STRING"), ("note", "STRING")
            ),
        ),
        ("mart", "mart", "model", "merge", "t.mart", ["base", "base", "ghost"]),
        ("top", "top", "model", "table", "t.top", ["mart"]),
        ("check", "check", "test", "unique", None, ["base"]),
        project="shop",
    ),
    "project_sources": rows(
        "node_id project source_name table_name used_by",
        ("raw", "shop", "a", "raw.a", ["base"]),
    ),
    "build_runs": rows(
        "run_id started_at ended_at full_refresh capture",
        ("r1", march_datetime(10), march_datetime(10, 3), False, True),
        ("r2", march_datetime(17), march_datetime(17, 3), None, False),
        ("r3", march_datetime(28), None, True, True),
        project="shop",
        env="prod",
        command="build",
    ),
    "run_results": rows(
        """run_id node_id model_name resource_type strategy status started_at ended_at job_id
        rows_inserted rows_updated failures""",
        (
            "r1",
            "base",
            "base",
            "model",
            "merge",
            "success",
            march_datetime(10),
            march_datetime(10, 1),
            1,
            0,
            0,
        ),
        (
            "r1",
            "mart",
            "mart",
            "model",
            "merge",
            "success",
            march_datetime(10, 1),
            march_datetime(10, 2),
            6,
            0,
            8,
        ),
        *[
            (
                "r1",
                "check",
                "check",
                "test",
                "unique",
                "fail",
                march_datetime(10, 1),
                march_datetime(10, 1, 30),
                9,
                None,
                None,
                3,
            )
        ]
        * 2,
        (
            "r2",
            "base",
            "base",
            "model",
            "merge_when_changed",
            "success",
            march_datetime(17),
            march_datetime(17, 1),
            13,
            1,
            2,
        ),
        (
            "r2",
            "check",
            "check",
            "test",
            "unique",
            "pass",
            march_datetime(17, 1),
            march_datetime(17, 2),
        ),
        (
            "r3",
            "base",
            "base",
            "model",
            "merge",
            "error",
            march_datetime(28),
            march_datetime(28, 1),
            99,
        ),
        ("r3", "mart", "mart", "model", "merge", "skipped"),
        ("r3", "top", "top", "model", "table", "skipped"),
        ("r3", "check", "check", "test", "unique", "skipped"),
    ),
    "job_log": [
        _make_job_row(1, march_datetime(10), "model base", (1, 10)),
        _make_job_row(
            2,
            march_datetime(10, 0, 10),
            None,
            (2, 20),
            parent_job_id=1,
            destination_table="t.base",
            referenced_tables=["raw.b"],
        ),
        _make_job_row(3, march_datetime(10, 0, 20), None, (4, 40), parent_job_id=2),
        _make_job_row(4, march_datetime(10, 0, 30), None, (8, 80), parent_job_id=3),
        _make_job_row(5, march_datetime(10, 0, 50), "post_hook base", (16,)),
        _make_job_row(
            6,
            march_datetime(10, 1),
            "model mart",
            (32, 60),
            destination_table="t.mart",
            referenced_tables=["t.base"],
        ),
        _make_job_row(7, march_datetime(10, 1), None, (), parent_job_id=6),
        _make_job_row(8, march_datetime(10, 1), None, (1000,), parent_job_id=7),
        _make_job_row(
            9,
            march_datetime(10, 1),
            "test check",
            (64, 6),
            started_at=march_datetime(10, 1, 30),
            ended_at=march_datetime(10, 3),
        ),
        *[
            _make_job_row(
                10,
                march_datetime(11),
                None,
                (100,),
                referenced_tables=["t.base"],
                **SEARCH_JOB_FIELDS,
            )
        ]
        * 2,
        _make_job_row(
            11,
            march_datetime(11, 1),
            None,
            (200,),
            referenced_tables=["t.base", "t.base"],
            **SEARCH_JOB_FIELDS,
        ),
        _make_job_row(12, march_datetime(11, 1), None, (0, 10), error_reason="timeout"),
        _make_job_row(
            13,
            march_datetime(17),
            "model base",
            (LARGE_BYTE_COUNT, 15),
            destination_table="t.base",
            exported_at=march_datetime(27),
        ),
    ],
    "job_reads": rows(
        "job_id table_name",
        (2, "raw.b"),
        (4, "raw.b"),
        (4, "t.base"),
        (77, "raw.c"),
        read_at=march_datetime(10),
    ),
    "orders": rows("o_orderkey", (1,), (2,), (3,)),
    "lineitem": rows(
        "l_orderkey l_linenumber l_tax",
        *[(1, 1, 0.0)] * 7,
        (1, 1, 0.5),
        (2, None),
        (2, None),
        (9, 1),
    ),
    "csv_lines": _make_line_rows(
        "path",
        **{
            "a/crm.csv": [
                "account_ref,account_name,segment,opened_on",
                "k1,Ash,Public,",
                'K1,"Ash, Jr",Startup,',
            ],
            "a/billing.csv": [
                "invoice_ref,account_ref,amount_cents,booked_on",
                "i1,k1,5,2025-03-01",
                "",
                "i2,k2,,",
            ],
            "b/billing.csv": [
                "invoice_ref,account_ref,amount_cents,booked_on",
                "i3,k1,+5,",
                "i4,k1,5,2025-02-30",
                "x",
            ],
            "b/crm.csv": ["account_ref", "k3"],
        },
    ),
    "event_log_lines": _make_line_rows(
        "log_file",
        app=[
            _make_event_json("JobStart", {"Job ID": 1, "Stage IDs": [0, 1]}),
            _make_event_json(
                "JobStart",
                {
                    "Job ID": 0,
                    "Stage IDs": [0],
                    "Properties": {"cost.model_name": "base"},
                },
            ),
            *[
                _make_event_json(
                    "TaskEnd",
                    {"Stage ID": stage, "Task Metrics": {"Executor Run Time": 5}},
                )
                for stage in (0, 0, 7)
            ],
            '{"Event": "SparkListenerTaskEnd", "Stage ID": 0',
        ],
    ),
    "documents": rows("doc_id text", (1, f" R&D\n{'x' * 32} {'y' * 70} "), (2, None)),
    "pages": rows("page_id url html", (1, "straße?a&b", '<a b="c">&amp;')),
    "page_specs": rows(
        "spec_id file_facts inline_facts palette sections",
        (
            1,
            rows("key value", ("owner", "Ash"), ("Owner", "Elm")),
            rows("key value", ("owner", None)),
            rows(
                "variant key value",
                ("light", "BG", "red"),
                ("light", "new", "1"),
                ("Dark", "bg", "x"),
            ),
            json.dumps(
                {
                    "hero": {"accent": "pink"},
                    "casts": [{"command": "ls", "lines": ["a", 7, {"c": "loud"}]}],
                }
            ),
        ),
    ),
    "theme_tokens": rows(
        "variant ordinal token value",
        ("light", 1, "edge", "__BG__"),
        ("light", 2, "bg", "white"),
        ("dark", 1, "bg", ""),
    ),
    "asset_templates": rows(
        "template_id name kind template",
        (1, "top", "hero", "__EDGE__ __BG__ __bg__"),
        (2, "top", "banner"),
        (3, "note", "banner"),
        spec_id=1,
    ),
    "published_files": rows(
        "file_name size_bytes",
        ("top-dark.svg", 1),
        ("note-dark.svg", 2),
        ("a.txt", 4),
        spec_id=1,
    ),
}
