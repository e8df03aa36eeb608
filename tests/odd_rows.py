"""Small input tables covering edge cases: nulls, duplicates, ties, cycles, dangling references and hot keys.

All values are synthetic, including the malformed CSV and JSON. They are sampled from small sets to force
collisions between rows. Only ids and arrival times are never null, and rows sharing an id are exact duplicates.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

START = datetime(2025, 3, 3)

PROJECTS = ("shop", "shop", "shop", "Shop", "ledger", "", "(unlabelled)")
MODELS = ("orders", "orders", "orders", "Orders", "stock", "é", "")
ENVS = ("prod", "prod", "prod", "dev", "PROD", None)
RESOURCE_TYPES = (
    "model",
    "model",
    "test",
    "test",
    "post_hook",
    "post_hook",
    "snapshot",
    "seed",
    "operation",
    "TEST",
)
TABLES = (
    "shop.orders",
    "shop.orders",
    "shop.Orders",
    "shop.stock",
    "ledger.days",
    "",
    None,
)
QUERIES = (
    "SELECT 1 FROM t2 WHERE UPPER(t.Email) = 'a''b' AND lower ( city ) = 'x 12'",
    "select my_upper(a), upper(b.), Lower(\tx.y.Z_1\n), upper(upper(c)) -- upper(email)",
    "MERGE t USING s ON t.id = 'unpaired 7",
    "éupper(d) 9lower(e) upper(f g)",
    "",
    None,
)
NAMES = (
    "Ash",
    "ash",
    "Äsh",
    "ash ",
    " ash",
    "A-sh",
    "Ash2",
    "Øre",
    "Ясень",
    "ЯСЕНЬ",
    "",
    None,
)
EMAILS = (
    "a@x.example",
    "A@X.example",
    "é@x.example",
    "É@x.example",
    "e@x.example",
    "ß@x.example",
    "SS@x.example",
)
CITIES = (
    "vélmonde",
    "VÉLMONDE",
    "Velmonde",
    "Großhallin",
    "GROSSHALLIN",
    "ТОРМЕЛИН",
    "vélmonde ",
    "",
    None,
)
SEGMENTS = (
    "Enterprise",
    "Enterprise",
    "ENTERPRISE",
    "enterprise ",
    "Startup",
    "public",
    "",
    None,
)
WORDS = (
    "a",
    "R&D",
    "<b>",
    "&amp;",
    '"quoted"',
    "straße",
    "🙂🙂",
    "x" * 36,
    "y" * 105,
    "twelve-chars",
)
SEPARATORS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t \r\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\u200b",
)
FACT_VALUES = (
    "7",
    "-0.004",
    "1234567.125",
    "999.995",
    "2.5",
    "1e3",
    "{runs}",
    "__BG__",
    "",
    None,
)
TEMPLATE_FRAGMENTS = (
    "text ",
    "{runs}",
    "{runs:,.2f}",
    "{share:,.0f}",
    "{{",
    "}}",
    "__BG__",
    "__EDGE__",
    "__bg__",
    "$1\\",
)
INVALID_FRAGMENTS = ("{", "}", "{}", "{1st}", "{runs:.2f}", "{nobody}", "{Runs}")


class EdgeCaseRowGenerator:
    """Generate edge-case rows. Each public method returns rows for the input table of the same name."""

    def __init__(self, seed: int = 0):
        self._random = Random(seed)

    def job_log(self) -> list[dict]:
        chain = {job_id: job_id - 1 for job_id in range(201, 215)}
        cycles = {220: 221, 221: 222, 222: 220, 223: 223, 224: 222}
        rows = []
        for job_id in range(1, 400):
            started_at = self._time()
            parent_id = self._any(None, None, None, 1, 1, self._random.randrange(450))
            rows.append(
                {
                    "job_id": job_id,
                    "parent_job_id": (chain | cycles).get(job_id, parent_id),
                    "created_at": started_at,
                    "started_at": self._or_null(started_at),
                    "ended_at": self._or_null(started_at + self._duration()),
                    "exported_at": started_at + timedelta(days=self._any(0, 0, 4)),
                    "principal": self._any(
                        "builder", "builder", "Builder", "analyst", "", None
                    ),
                    "statement_type": self._any("SELECT", "MERGE", "INSERT", None),
                    "labels": None if job_id in chain else self._labels(),
                    "query_text": self._any(*QUERIES),
                    "destination_table": self._any(*TABLES, f"unread.{job_id % 3}"),
                    "referenced_tables": self._list(*TABLES),
                    "bytes_processed": self._any(0, 10**6, 10**9, -1, None),
                    "bytes_billed": self._any(
                        0, 1, 5, 5, 7, 7, 9, 15 * 10**9, 25 * 10**9, -15 * 10**9, None
                    ),
                    "slot_ms": self._any(0, 3, 1000, 10**10, -4, None),
                    "cache_hit": self._any(True, False, None),
                    "error_reason": self._any(None, None, None, None, "timeout", ""),
                }
            )
        return self._with_copies(rows)

    def build_runs(self) -> list[dict]:
        rows = []
        for run_index in range(24):
            started_at = START + timedelta(days=self._random.randrange(8) * 3)
            rows.append(
                {
                    "run_id": f"run-{run_index}",
                    "project": self._any(*PROJECTS),
                    "env": self._any(*ENVS),
                    "command": self._any("build", "test"),
                    "started_at": started_at,
                    "ended_at": self._or_null(started_at + self._duration()),
                    "full_refresh": self._any(False, False, True, None),
                    "capture": self._any(True, True, False, None),
                }
            )
        return self._with_copies(rows)

    def run_results(self) -> list[dict]:
        run_node_pairs = [
            (run, node)
            for run in range(2, 26)
            for node in range(26)
            if run == 2 or self._chance(0.55)
        ]
        rows = []
        for run, node in run_node_pairs:
            started_at = self._time()
            statuses = (
                ("pass", "pass", "warn", "fail") if node % 3 == 2 else ("success",) * 4
            )
            rows.append(
                {
                    "run_id": f"run-{run}",
                    "node_id": f"node-{node}",
                    "resource_type": "test" if node % 3 == 2 else "model",
                    "model_name": self._any(*MODELS),
                    "strategy": self._any(
                        "merge", "merge_when_changed", "table", "view", None
                    ),
                    "status": self._any(
                        *statuses, "error", "skipped", "skipped", "Success"
                    ),
                    "started_at": self._or_null(started_at),
                    "ended_at": self._or_null(started_at + self._duration()),
                    "job_id": self._any(
                        None,
                        1,
                        self._random.randrange(450),
                        self._random.randrange(200, 225),
                    ),
                    "rows_inserted": self._any(0, 0, 0, 5, None),
                    "rows_updated": self._any(0, 0, 0, 9, None),
                    "failures": self._any(0, 3, 8, None),
                }
            )
        return self._with_copies(rows)

    def project_nodes(self) -> list[dict]:
        cycles = {
            17: ["node-19"],
            18: ["node-17"],
            19: ["node-18", "node-3"],
            22: ["node-22"],
        }

        def make_dependencies(node_index: int) -> list | None:
            if 0 < node_index < 11:
                return [f"node-{node_index - 1}", "node-24"]
            dangling_refs = ("node-24", "node-25", None)
            return cycles.get(node_index) or self._list(
                "node-0",
                f"node-{node_index - 2}",
                f"node-{node_index - 5}",
                *dangling_refs,
            )

        def make_columns() -> list | None:
            choices = {
                "name": ("id", "ID", "city", None),
                "data_type": ("INT", "int", "İNT", None),
            }
            return self._structs(**choices, collation_name=(None, None, "und:ci"))

        return [
            {
                "node_id": f"node-{node_index}",
                "project": self._any(*PROJECTS),
                "model_name": self._any(*MODELS),
                "resource_type": (
                    "test"
                    if node_index % 3 == 2
                    else self._any("model", "model", "model", "seed")
                ),
                "strategy": self._any(
                    "merge", "merge", "merge_when_changed", "table", None
                ),
                "table_name": self._any(*TABLES),
                "depends_on": make_dependencies(node_index),
                "contract_enforced": self._any(True, True, False, None),
                "declared_columns": make_columns(),
                "built_columns": make_columns(),
            }
            for node_index in range(24)
        ]

    def project_sources(self) -> list[dict]:
        consumers = [*(f"node-{i}" for i in range(26)), "source-1", None]
        return [
            dict(
                node_id=name,
                project="shop",
                source_name=name,
                table_name=table,
                used_by=self._list(*consumers),
            )
            for name, table in zip(
                ["node-3", *(f"source-{i}" for i in range(13))], TABLES * 2
            )
        ]

    def job_reads(self) -> list[dict]:
        reads = [
            (self._random.randrange(450), self._any(*TABLES, "raw.hidden"))
            for _ in range(400)
        ]
        return self._with_copies(
            [
                {"job_id": job, "table_name": table, "read_at": START}
                for job, table in reads
            ]
        )

    def crm_accounts(self) -> list[dict]:
        choices = {
            "account_name": NAMES,
            "email": (*EMAILS, None),
            "city": CITIES,
            "segment": SEGMENTS,
            "score": (0.0, -0.0, float("nan"), 1.5, None),
            "tags": (["a", "b"], ["b", "a"], ["a", None], [], None),
            "last_seen_at": (START, START + timedelta(1), None),
        }
        ids = [*range(14), 0, 0, 0, 0, 0, None]
        accounts = {
            account_id: {name: self._any(*values) for name, values in choices.items()}
            for account_id in ids
        }
        rows = [{"extracted_at": START + timedelta(days=12), "account_id": None}]
        for day in (0, 1, 7, 8, 17, 18, 26, 27):
            for account_id in self._random.sample(ids, 17):
                if self._chance(0.4):
                    name = self._any(*choices)
                    accounts[account_id][name] = self._any(*choices[name])
                extracted_at = START + timedelta(days=day, hours=2)
                rows.append(
                    {
                        "extracted_at": extracted_at,
                        "account_id": account_id,
                        **accounts[account_id],
                    }
                )
        self._random.shuffle(rows)
        return self._with_copies(
            [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        )

    def billing_changes(self) -> list[dict]:
        choices = {
            "account_id": (0, 0, 0, 1, 2, 3, 99, None),
            "payer_email": (*EMAILS, " a@x.example", None),
            "product": ("seat", "Seat", None),
            "status": ("open", "paid", "PAID", "lost", "", None),
            "amount_cents": (100, 250, -100, 0, None),
            "booked_on": [date(2025, 3, day) for day in (1, 10, 19, 20, 21, 29)],
            "is_deleted": (False, False, True),
        }
        lines, rows = {}, []
        for change_id in range(260):
            key = (
                (0, 1)
                if self._chance(0.33)
                else (self._random.randrange(25), self._any(1, 2))
            )
            line = lines.setdefault(
                key, {name: self._any(*values) for name, values in choices.items()}
            )
            for name in self._random.sample(list(choices), 2):
                line[name] = self._any(*choices[name])
            received_at = self._any(
                self._time(),
                self._time(),
                datetime(2025, 3, 27),
                datetime(2025, 3, 28, 5),
            )
            timestamps = {
                "changed_at": self._time() + timedelta(hours=self._any(-4, 2)),
                "received_at": received_at,
            }
            rows.append(
                {
                    "change_id": change_id,
                    "invoice_id": key[0],
                    "line_no": key[1],
                    **line,
                    **timestamps,
                }
            )
        return self._with_copies(rows)

    def csv_lines(self) -> list[dict]:
        crm_header = "account_ref,account_name,segment,opened_on"
        billing_header = "invoice_ref,account_ref,amount_cents,booked_on"
        accounts = [
            "a1,Ash,Startup,2024-02-29",
            'A1,"Ash, ""Jr""",Public,',
            "é,,,",
            "e ,x,Startup,",
            ",x,y,",
            "",
        ]
        invoices = [
            "i1,A1,5,2025-03-01",
            "I1,É,-007,",
            'i2,e,"9","2025-03-01"',
            "i3,,,",
            ",a1,1,",
            'i4,a1,"",',
            "",
        ]
        malformed_lines = [
            *(
                f"i9,a1,{amount},2025-03-01"
                for amount in ("+5", " 5", "5.0", "٥", "-", "9223372036854775808")
            ),
            *(
                f"i9,a1,5,{day}"
                for day in ("2025-02-29", "2025-3-1", "2025-03-01 ", "0000-01-01")
            ),
            *("i9,a1,5", "i9,a1,5,,", 'i"9,a1,5,', '"i9,a1,5,', '"i9"x,a1,5,', " "),
        ]
        files = {
            **{
                f"{folder}/crm.csv": [crm_header, *self._random.sample(accounts, 5)]
                for folder in ("a", "B", "é")
            },
            **{
                f"{folder}/billing.csv": [
                    billing_header,
                    *self._random.choices(invoices, k=12),
                ]
                for folder in ("a", "B")
            },
            **{
                f"bad{i}/billing.csv": [billing_header, "i8,a1,1,", line]
                for i, line in enumerate(malformed_lines)
            },
            "bare/crm.csv": [crm_header],
            "swapped/crm.csv": [billing_header, *invoices],
            "late/billing.csv": ["", billing_header, *invoices],
            "a/other.csv": [crm_header, *accounts],
            "crm.csv": [crm_header],
        }
        rows = [
            {"path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
        return [
            *rows,
            {"path": "headless/billing.csv", "line_no": 2, "line": invoices[0]},
        ]

    def event_log_lines(self) -> list[dict]:
        def make_job_start() -> str:
            labels = {
                f"cost.{entry['key']}": entry["value"]
                for entry in self._labels() or []
                if entry
            }
            job = {
                "Job ID": self._random.randrange(6),
                "Stage IDs": self._list(*range(8)),
            }
            return json.dumps(
                {"Event": "SparkListenerJobStart", **job, "Properties": labels or None}
            )

        def make_task_end() -> str:
            metrics = {
                "Executor CPU Time": 10**12,
                "Executor Run Time": self._or_null(7),
                "Input Metrics": self._or_null({"Bytes Read": 3}),
                "Output Metrics": self._any({"Bytes Written": 11}, {}),
                "Shuffle Write Metrics": {"Shuffle Bytes Written": 13},
                "Disk Bytes Spilled": 17,
            }
            task = {
                "Stage ID": self._any(0, 0, 0, None, *range(10)),
                "Task Metrics": self._or_null(metrics),
            }
            return json.dumps({"Event": "SparkListenerTaskEnd", **task})

        def make_malformed_event() -> str:
            return self._any(
                make_task_end()[:-2],
                make_job_start()[:50],
                f"[{make_task_end()}]",
                f"{make_task_end()} x",
                "{}",
                "7",
                "",
            )

        return [
            {
                "log_file": self._any("app-1", "app-1", "app-2", "app-3.inprogress"),
                "line_no": line_no,
                "line": self._any(
                    make_job_start,
                    make_task_end,
                    make_task_end,
                    make_task_end,
                    make_malformed_event,
                )(),
            }
            for line_no in range(200)
        ]

    def page_specs(self) -> list[dict]:
        def make_item() -> dict:
            line = self._any(
                "plain",
                '{"t": 1}',
                {"t": "é\n", "c": "good", "bold": True},
                {"t": 5, "bold": 1},
                {},
                7,
            )
            card = {
                "title": "{runs} runs",
                "body": self._text(),
                "colour": self._any("good", "good", "pink", None),
            }
            fields = {
                **{
                    name: self._template()
                    for name in (
                        "name",
                        "title",
                        "eyebrow",
                        "label",
                        "command",
                        "subtitle",
                    )
                },
                "body": self._text(),
                "accent": self._any("primary", "primary", "Primary", 3, None),
                "cards": self._any(
                    [card] * self._random.randrange(5), [card, "loose"], "none"
                ),
                "lines": self._any(
                    [line, None, {"c": self._any("faint", "loud", 2)}],
                    [line],
                    [],
                    "none",
                ),
            }
            return {name: value for name, value in fields.items() if self._chance(0.85)}

        def make_sections() -> str | None:
            single_sections = {
                name: self._any(make_item(), make_item(), "text", None)
                for name in ("hero", "cta")
            }
            list_sections = {
                name: self._any(
                    [make_item(), 1, make_item()], [make_item()], make_item()
                )
                for name in ("banners", "casts", "strips")
            }
            valid_json = json.dumps(single_sections | list_sections)
            return (
                valid_json
                if self._chance(0.7)
                else self._any(
                    valid_json[:-1], f"[{valid_json}]", "{}", "null", "", None
                )
            )

        def make_facts() -> list | None:
            return self._structs(
                key=("runs", "runs", "share", "Runs", None), value=FACT_VALUES
            )

        palette = {
            "variant": ("light", "dark", "Dark", None),
            "key": ("bg", "BG", "Edge", "NEW", None),
        }
        return [
            {
                "spec_id": spec_id,
                "file_facts": self._any(
                    [{"key": key, "value": "1234.5"} for key in ("runs", "share")],
                    make_facts(),
                ),
                "inline_facts": make_facts(),
                "palette": self._structs(
                    **palette, value=("red", "__NEW__", "__BG__", "", None)
                ),
                "sections": make_sections(),
            }
            for spec_id in range(30)
        ]

    def asset_templates(self) -> list[dict]:
        return [
            {
                "template_id": template_id,
                "spec_id": self._any(
                    0, self._random.randrange(34), self._random.randrange(34)
                ),
                "name": self._any("hero", "hero", "Hero", "hero-dark", "intro "),
                "kind": self._any("hero", "cast", "banner", "banner", "Banner"),
                "template": self._template(),
            }
            for template_id in range(200)
        ]

    def published_files(self) -> list[dict]:
        names = (
            "hero-light.svg",
            "hero-dark.svg",
            "Hero-dark.svg",
            "intro -dark.svg",
            "notes.txt",
        )
        return [
            {
                "spec_id": spec,
                "file_name": name,
                "size_bytes": self._or_null(40),
                "modified_at": self._or_null(START),
            }
            for spec in range(36)
            for name in names
            if self._chance(0.6)
        ]

    def theme_tokens(self) -> list[dict]:
        tokens = [
            ("light", 1, "edge", "1px __BG__"),
            ("light", 2, "bg", "white __EDGE__ __BG__"),
            ("dark", 1, "bg", "$0 __EDGE__"),
            ("dark", 1, "edge", "grey\\"),
            ("print", 1, "bg", ""),
        ]
        return [
            dict(zip(("variant", "ordinal", "token", "value"), token))
            for token in tokens
        ]

    def documents(self) -> list[dict]:
        texts = [None, "", " \u00a0\n", *(self._text() for _ in range(30))]
        return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    def pages(self) -> list[dict]:
        urls = ("https://x.example/?a=1&b=<é>", "", None)
        return [
            {"page_id": i, "url": self._any(*urls), "html": self._or_null(self._text())}
            for i in range(20)
        ]

    def orders(self) -> list[dict]:
        return [{"o_orderkey": key} for key in range(12)]

    def lineitem(self) -> list[dict]:
        choices = {
            "l_orderkey": (0, 0, 0, 0, 1, 2, 3, 4, 5, 99),
            "l_linenumber": (1, 1, 2, 3, None),
            "l_tax": (0.0, -0.0, float("nan"), None),
            "l_returnflag": ("A", "a", None),
        }
        return [
            {name: self._any(*values) for name, values in choices.items()}
            for _ in range(70)
        ]

    def _any(self, *values):
        return self._random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _or_null(self, value):
        return value if self._chance(0.88) else None

    def _list(self, *values) -> list | None:
        return self._or_null(self._random.choices(values, k=self._random.randrange(4)))

    def _structs(self, **choices: tuple) -> list | None:
        structs = [
            {name: self._any(*values) for name, values in choices.items()}
            for _ in range(5)
        ]
        return self._or_null(
            [self._or_null(struct) for struct in structs[: self._random.randrange(6)]]
        )

    def _time(self) -> datetime:
        return START + timedelta(hours=6 * self._random.randrange(112))

    def _duration(self) -> timedelta:
        hour_us = 3_600_000_000
        return timedelta(
            microseconds=self._any(
                0,
                1_500,
                -1_500,
                hour_us,
                hour_us + 1,
                6 * hour_us,
                30 * hour_us,
                200 * hour_us,
            )
        )

    def _labels(self) -> list | None:
        values = dict(
            app=("builder", " "),
            project=PROJECTS,
            env=ENVS,
            resource_type=RESOURCE_TYPES,
            model_name=MODELS,
        )
        entries = [
            {"key": key, "value": self._any(*values[key])}
            for key in values
            if self._chance(0.85)
        ]
        invalid_entries = [
            {"key": key, "value": value}
            for key, value in (("project", None), ("ENV", "x"), (None, None))
        ]
        entries += self._list(None, *invalid_entries) or []
        self._random.shuffle(entries)
        return self._or_null(entries)

    def _text(self) -> str:
        return "".join(
            self._any(*SEPARATORS) + self._any(*WORDS)
            for _ in range(self._random.randrange(25))
        )

    def _template(self) -> str | None:
        fragments = self._random.choices(
            TEMPLATE_FRAGMENTS, k=self._random.randrange(5)
        )
        if self._chance(0.2):
            fragments.insert(self._random.randrange(5), self._any(*INVALID_FRAGMENTS))
        return self._or_null("".join(fragments))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self._random.choices(rows, k=len(rows) // 5)
            + [self._any(*rows)] * (len(rows) // 2)
        )
        self._random.shuffle(rows)
        return rows
