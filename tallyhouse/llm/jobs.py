"""Jobs that run each operator with production settings on the `documents` and `labels` tables of an input directory.

Jobs that fit a model exclude a fraction of the documents from training and flag them as `held_out`, so results on
those rows estimate performance on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard import near_duplicate_groups
from tallyhouse.llm.katz import KatzModel
from tallyhouse.llm.language_id import LanguageFilters
from tallyhouse.llm.licenses import LicenseScanner
from tallyhouse.llm.packing import PackingRules, pack_documents
from tallyhouse.llm.quality import QualityCutoffs
from tallyhouse.llm.quality_signals import with_signals
from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.llm.search import SearchIndex
from tallyhouse.llm.sentence_pieces import encode_pieces
from tallyhouse.llm.subwords import tokenizer_file
from tallyhouse.llm.token_counts import count_tokens, replace_matches
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.sources.inputs import read_input

# Labels for a subset of the documents: `quality` is 1 for good quality, and `toxic` is 1 for toxic text.
LABEL_COLUMNS = "doc_id bigint, quality int, toxic int"

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_RULES = PackingRules(end_id=1, max_tokens=2048)
EMAIL_ADDRESS = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
QUERY_SAMPLE_INTERVAL = 100


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table with an explicit schema."""
    return spark.read.schema(LABEL_COLUMNS).parquet(f"{data_dir}/labels.parquet")


def masked_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking email addresses, and report how much was re-encoded."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = materialize_rows(
        count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    ).withColumn("n_tokens_before", F.col("n_tokens"))
    masked_df = replace_matches(counts_df, EMAIL_ADDRESS, "<EMAIL>", tokenizer_path)
    return masked_df.select(
        "doc_id", "n_tokens_before", "n_edits", "reencoded_chars", "n_tokens"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability and perplexity with a Katz model trained on 90% of the corpus."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = _assign_fold(10) == 0
    model = KatzModel.fit(docs.where(~is_held_out), order)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.discounts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return LicenseScanner().scan(read_input(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's position and a checksum of its token ids."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    packed_df = pack_documents(
        read_input(spark, data_dir, "documents"), tokenizer_path, PACKING_RULES
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on two thirds of the corpus."""
    is_held_out = _assign_fold(3) == 1
    filters = LanguageFilters.fit(
        read_input(spark, data_dir, "documents").where(~is_held_out)
    )
    return filters.predict(_read_documents(spark, data_dir)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "n_byte_pieces", "round_trip", "piece_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic with a model trained on 80% of the labels."""
    is_held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        read_input(spark, data_dir, "documents"),
        read_labels(spark, data_dir).where(~is_held_out),
    )
    prediction = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(_read_documents(spark, data_dir)).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and check them against the base rules and per-language cutoffs."""
    signals_df = materialize_rows(
        with_signals(_read_documents(spark, data_dir, "lang")).drop("text")
    )
    evaluated_df = QualityCutoffs.fit(signals_df, read_labels(spark, data_dir)).judge(
        signals_df
    )
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    passes_rules = (F.size("failed_rules") == 0).alias("kept")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id",
        *[f"signals.{name}" for name in signal_names],
        passes_rules,
        failed_rules,
    )


def most_similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` BM25 matches for the full text of every 100th document, including self-matches."""
    docs = read_input(spark, data_dir, "documents")
    queries = docs.where(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries, k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using 5-word shingles and a 0.75 Jaccard threshold."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_parallelism(
        read_input(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
