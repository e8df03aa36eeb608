import re
from pathlib import Path

from tallyhouse.jobs import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_examples_run(spark, data_root, tmp_path):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    for example in examples:
        exec(
            example,
            {
                "spark": spark,
                "data_dir": str(data_root / "sf0.001"),
                "warehouse": str(tmp_path),
            },
        )
