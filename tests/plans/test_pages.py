import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import pages
from tallyhouse.plans.pages.releases import read_release, release_assets
from tallyhouse.sources.folders import list_files, read_files, write_files
from tests.brute_force import reference_fill_template
from tests.support import assert_same_rows, create_df, collect_sorted, write_inputs


class ReferenceSite:
    """Pure-Python reference implementation of asset publishing for the page tables in a directory."""

    def __init__(self, data_dir: str):
        def read_table(name: str) -> list[dict]:
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.data_dir = data_dir
        self.specs = defaultdict(
            dict, {spec["spec_id"]: spec for spec in read_table("page_specs")}
        )
        self.templates = sorted(
            read_table("asset_templates"), key=lambda template: template["template_id"]
        )
        self.theme = sorted(
            read_table("theme_tokens"),
            key=lambda token: (token["ordinal"], token["token"]),
        )
        self.published = {
            (file["spec_id"], file["file_name"])
            for file in read_table("published_files")
        }

    def fill(self, template: dict) -> tuple[str | None, str | None]:
        spec = self.specs[template["spec_id"]]
        facts = [
            fact
            for source in ("file_facts", "inline_facts")
            for fact in spec.get(source) or []
            if fact
        ]
        return reference_fill_template(
            template["template"], {fact["key"]: fact["value"] for fact in facts}
        )

    def content(self, template: dict, variant: str) -> str | None:
        tokens = {
            token["token"]: token["value"]
            for token in self.theme
            if token["variant"] == variant
        }
        for entry in self.specs[template["spec_id"]].get("palette") or []:
            if entry and None not in entry.values() and entry["variant"] == variant:
                tokens[entry["key"].lower()] = entry["value"]
        text, _ = self.fill(template)
        for token in tokens if text else []:
            text = tokens[token].join(text.split(f"__{token}__".upper()))
        return text

    def files(self) -> dict[tuple[int, str], str | None]:
        return {
            (template["spec_id"], f"{template['name']}-{variant}.svg"): self.content(
                template, variant
            )
            for template in self.templates
            for variant in ("light", "dark")
            if variant == "light" or template["kind"] != "banner"
        }


@pytest.fixture(params=["sample_dir", "odd_dir"])
def site(request) -> ReferenceSite:
    return ReferenceSite(request.getfixturevalue(request.param))


def test_render_template(spark, site):
    expected = [
        (template["template_id"], *site.fill(template)) for template in site.templates
    ]
    assert_same_rows(pages.render_template(spark, site.data_dir).collect(), expected)


def test_publish_stores_rendered_assets_removes_stale_files_and_is_idempotent(
    spark, dataset, site
):
    files = site.files()
    expected = [
        (*file, content, file in site.published) for file, content in files.items()
    ]
    assert_same_rows(
        pages.asset_publish(spark, site.data_dir, dataset.path).collect(), expected
    )

    stale = {
        (template["spec_id"], f"{template['name']}-dark.svg")
        for template in site.templates
    } - files.keys()
    rendered = {file: content for file, content in files.items() if content is not None}
    stored = dict.fromkeys(site.published - stale) | rendered
    assert stale & site.published
    assert_same_rows(
        dataset.read("assets").collect(),
        [(*file, content) for file, content in stored.items()],
    )
    unfilled = collect_sorted(
        dataset.read("unfilled_templates"), "spec_id", "file_name"
    )
    assert_same_rows(unfilled, files.keys() - rendered.keys())

    version = dataset.table("assets").version
    assert_same_rows(
        pages.asset_publish(spark, site.data_dir, dataset.path).collect(), expected
    )
    assert dataset.table("assets").version == version


def test_stale_output_removal_is_idempotent(spark, dataset, odd_dir):
    def run_removal():
        actions_df = pages.stale_output_removal(spark, odd_dir, dataset.path)
        return set(
            collect_sorted(
                actions_df.where("action = 'delete'"), "spec_id", "file_name"
            )
        )

    removed = run_removal()
    assert removed and not run_removal()
    assert_same_rows(
        collect_sorted(dataset.read("removed_files"), "spec_id", "file_name"), removed
    )
    assert_same_rows(
        collect_sorted(dataset.read("file_listing"), "spec_id", "file_name"),
        ReferenceSite(odd_dir).published - removed,
    )


def test_copy_is_interpolated_then_wrapped_then_escaped(spark, tmp_path):
    sections = {
        "hero": {
            "title": "not shown",
            "eyebrow": "{team}",
            "subtitle": "x" * 104 + " {team} end",
            "note": "{gone}",
        },
        "banners": [{"body": " \n"}, {"body": "x" * 104 + " y"}],
        "strips": [
            {
                "cards": [
                    "loose",
                    {"body": "& " * 19, "stat": "{runs:,.0f}  runs", "title": 7},
                ]
            }
        ],
    }
    facts = [{"key": "team", "value": "r&d"}, {"key": "runs", "value": "1200"}]
    specs = [
        {"spec_id": 1, "inline_facts": facts, "sections": json.dumps(sections)},
        {"spec_id": 2},
    ]
    lines_df = pages.spec_copy_lines(spark, write_inputs(tmp_path, page_specs=specs))
    assert collect_sorted(lines_df.drop("spec_id")) == [
        ("banners", 1, 0, "body", 0, "x" * 104, None),
        ("banners", 1, 0, "body", 1, "y", None),
        ("hero", 0, 0, "eyebrow", 0, "R&amp;D", None),
        ("hero", 0, 0, "note", 0, None, "unknown_fact"),
        ("hero", 0, 0, "subtitle", 0, "x" * 104 + " r&amp;d", None),
        ("hero", 0, 0, "subtitle", 1, "end", None),
        ("strips", 0, 1, "body", 0, " ".join(["&amp;"] * 18), None),
        ("strips", 0, 1, "body", 1, "&amp;", None),
        ("strips", 0, 1, "stat", 0, "1,200  runs", None),
    ]


def test_cast_lines_preserve_positions_and_icons_are_not_interpolated(spark, tmp_path):
    sections = {
        "casts": [
            {
                "command": "run",
                "lines": [
                    "  a < {n}",
                    {"t": "{n} done", "c": "good"},
                    "",
                    7,
                    {},
                    "{gone}",
                ],
            }
        ],
        "strips": [{"cards": [{"icon": "{n}&"}], "lines": ["not a cast"]}],
    }
    specs = [
        {
            "spec_id": 1,
            "file_facts": [{"key": "n", "value": "3"}],
            "sections": json.dumps(sections),
        }
    ]
    lines_df = pages.spec_copy_lines(spark, write_inputs(tmp_path, page_specs=specs))
    assert collect_sorted(lines_df, "field", "line_no", "line", "fault") == [
        ("command", 0, "run", None),
        ("icon", 0, "{n}&amp;", None),
        ("lines", 0, "  a &lt; 3", None),
        ("lines", 1, "3 done", None),
        ("lines", 2, "", None),
        ("lines", 4, "", None),
        ("lines", 5, None, "unknown_fact"),
    ]


def test_labels_are_interpolated_and_escaped_and_accents_fall_back_to_default(
    spark, tmp_path
):
    sections = {
        "hero": {"title": '"{team}" <{runs:,.1f}>', "accent": "good"},
        "cta": {"label": "{gone}", "accent": "Good"},
        "banners": [
            {"eyebrow": "a }", "title": "{{b}}", "accent": 3},
            "loose",
            {"eyebrow": 1, "title": "b"},
        ],
        "casts": [{"command": "ls {team}"}, {}],
        "strips": [
            {"label": "{team}", "cards": [{"colour": "cyan"}, {}, {"colour": "pink"}]},
            {"cards": "none"},
        ],
    }
    facts = [{"key": "team", "value": "r&d"}, {"key": "runs", "value": "1200.25"}]
    specs = [
        {"spec_id": 1, "inline_facts": facts, "sections": json.dumps(sections)},
        {"spec_id": 2, "sections": "{"},
    ]
    assert collect_sorted(
        pages.asset_labels(spark, write_inputs(tmp_path, page_specs=specs)).drop(
            "spec_id"
        )
    ) == [
        ("banners", 0, "a } - {b}", ["primary"]),
        ("banners", 2, None, ["primary"]),
        ("casts", 0, "Captured terminal output of: ls r&amp;d", ["primary"]),
        ("casts", 1, None, ["primary"]),
        ("cta", 0, None, [None]),
        ("hero", 0, "&quot;r&amp;d&quot; &lt;1,200.2&gt;", ["good"]),
        ("strips", 0, "{team}", ["cyan", "primary", None]),
        ("strips", 1, "Feature strip", []),
    ]


def test_replace_tokens_supports_large_themes(spark, tmp_path):
    theme = [
        {"variant": "light", "ordinal": n, "token": f"t{n}", "value": f"__T{n + 1}__"}
        for n in range(12_000)
    ]
    data_dir = write_inputs(
        tmp_path,
        theme_tokens=theme,
        asset_templates=[{"template_id": 1, "template": "__T0__"}],
    )
    assert collect_sorted(pages.replace_tokens(spark, data_dir)) == [
        (1, "light", "__T12000__")
    ]


def test_release_contains_new_files_and_non_stale_previous_files(spark, site, tmp_path):
    def read_from_disk(root) -> dict:
        return {
            (int(path.parent.name), path.name): path.read_bytes().decode()
            for path in root.glob("*/*")
        }

    previous_dir = tmp_path / "earlier"
    release_dir = tmp_path / "new release"
    for spec_id, name in site.published:
        (previous_dir / str(spec_id)).mkdir(parents=True, exist_ok=True)
        (previous_dir / str(spec_id) / name).write_text("earlier" * (spec_id % 2))
    previous_files = read_from_disk(previous_dir)
    files = site.files()
    stale = {
        (template["spec_id"], f"{template['name']}-dark.svg")
        for template in site.templates
    } - files.keys()
    rendered = {file: content for file, content in files.items() if content is not None}
    expected = {
        file: content for file, content in previous_files.items() if file not in stale
    } | rendered

    for _ in range(2):
        release = release_assets(
            spark, site.data_dir, str(previous_dir), str(release_dir)
        )
        assert (read_from_disk(release_dir), read_from_disk(previous_dir)) == (
            expected,
            previous_files,
        )
    assert (release.written, release.removed) == (
        len(rendered),
        len(stale & site.published),
    )
    assert release.unfilled.count() == len(files) - len(rendered)
    actual = read_release(spark, str(release_dir)).collect()
    assert_same_rows(
        actual,
        [(*file, content, len(content.encode())) for file, content in expected.items()],
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    files = [
        (folder, name, b"x")
        for folder in ("..", "a/b")
        for name in ("../up", "", ".", "100%2F", "_x.gz")
    ]
    root = str(tmp_path / "root")
    assert write_files(
        create_df(spark, "folder string, file_name string, content binary", *files),
        root,
    ) == len(files)
    assert len(list(tmp_path.glob("root/*/*"))) == len(files)
    assert collect_sorted(read_files(list_files(spark, root), root)) == sorted(files)
