"""Turn raw documents into packed training sequences: filter toxic and low-quality text, deduplicate, then pack.

Each stage takes the Spark session, the previous stage's output, and the input directory, which supplies the labels.
All stages but the last only filter rows. Edge cases follow each operator's documented behavior: null or empty text
passes the first stage and fails the second, and duplicate rows are reduced to one. Extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import PACKING_RULES, PACKING_TOKENIZER, read_labels
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import QualityCutoffs
from tallyhouse.llm.quality_signals import with_signals
from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.llm.subwords import tokenizer_file
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.session import make_unique_column_name
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import create_scratch_dir, temporary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic by a model trained on the labelled documents in `sf_dir`."""
    model = ToxicityModel.fit(
        read_input(spark, sf_dir, "documents"), read_labels(spark, sf_dir)
    )
    return model.drop_toxic(ensure_min_parallelism(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and per-language cutoffs fitted on the labelled subset of `docs`."""
    signals_col = make_unique_column_name(docs)
    signals_df = materialize_rows(
        with_signals(ensure_min_parallelism(docs), signals_col)
    )
    return QualityCutoffs.fit(
        signals_df, read_labels(spark, sf_dir), signals_column=signals_col
    ).drop_rejected(signals_df)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 2048-token sequences, returning one row per document chunk."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_RULES)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet and read by the next stage."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with temporary():
            docs = materialize_rows(stage(spark, docs, sf_dir), stage_dir)
    return docs
