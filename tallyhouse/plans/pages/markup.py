"""Text wrapping and escaping for markup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import escape_attribute, escape_text, wrap_text
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.sources.inputs import read_input

# Line widths, in characters, for subtitles, captions and cards.
SUBTITLE_WIDTH = 108
CAPTION_WIDTH = 104
CARD_WIDTH = 36


def wrap_lines(
    spark: SparkSession, data_dir: str, width: int = CAPTION_WIDTH
) -> DataFrame:
    """Wrap each document and return one row per line, numbered from 0."""
    documents = ensure_min_parallelism(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return documents.select(
        "doc_id", F.posexplode(wrap_text(F.col("text"), width)).alias("line_no", "line")
    )


def wrap_and_rejoin(
    spark: SparkSession, data_dir: str, width: int = CARD_WIDTH
) -> DataFrame:
    """Return each document as a wrapped, escaped card body, with its line count and maximum unescaped line length."""
    documents = ensure_min_parallelism(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return documents.withColumn("wrapped", wrap_text(F.col("text"), width)).select(
        "doc_id",
        escape_text(F.array_join("wrapped", "\n")).alias("body"),
        F.size("wrapped").alias("lines"),
        F.coalesce(F.array_max(F.transform("wrapped", F.length)), F.lit(0)).alias(
            "longest"
        ),
    )


def escape_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape each page's HTML as text content and as an attribute value, and format its URL as a heading.

    The heading is upper-cased before escaping, because the reverse order would corrupt the entities.
    """
    return read_input(spark, data_dir, "pages").select(
        "page_id",
        escape_text(F.col("html")).alias("as_text"),
        escape_attribute(F.col("html")).alias("as_attribute"),
        escape_text(F.upper("url")).alias("heading"),
    )
