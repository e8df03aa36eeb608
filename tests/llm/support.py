"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import tallyhouse.llm
from tests.support import assert_same_rows, database, create_df

SYLLABLES = ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ne", "pi", "dor"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  leading and trailing  \n\n",
    "It's 12,345.67!! #tag <b>&amp;</b> a|b 50% $5 *x*",
    "ÉLAN İstanbul \u212a straße ΟΔΟΣ e\u0301 \u0301x no\u00a0break em\u2003space \u3000 wide \x85 \x1c sep",
    "漢字とかなの文、空白なし。😀👩\u200d👩\u200d👧 \x00 nul \U000f0000",
    "text with <|endoftext|> and <s> inside",
    "a" * 3000,
    "la " * 400,
    "same line\nsame line\r\nsame line\n \n \nother",
]
# Names that collide with the operators' output or temporary columns.
CLASHING_COLUMNS = [
    "score",
    "n_tokens",
    "signals",
    "start",
    "row",
    "node",
    "id",
    "address",
    "found",
    "_salt",
    "_",
]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate text from random synthetic words, with shorter words repeating more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (50, generate_text(50, 40))
    extra_rows = [
        (40, generate_text(40, 30_000)),
        duplicate_row,
        duplicate_row,
        (50, generate_text(51, 30)),
        (None, generate_text(52, 25)),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    return create_df(
        spark,
        f"doc_id long, text string, {extra_schema}",
        *[(*row, *CLASHING_COLUMNS) for row in rows],
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def assert_columns_match_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` matches a query in `tallyhouse/llm/sql`, comparing only the columns the query returns."""
    connection = database(data_dir)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    expected = connection.sql(
        Path(tallyhouse.llm.__file__)
        .with_name("sql")
        .joinpath(f"{query_name}.sql")
        .read_text()
    )
    assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())
