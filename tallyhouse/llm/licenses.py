"""License notice detection using an exact set-similarity join of text blocks and templates in native Spark SQL.

Each text is split into word blocks with 50% overlap, so any notice up to half a block long falls entirely within one
block, regardless of line wrapping. Blocks and templates are sets of tokens, where a token is a word bigram. A block
matches a template if it contains a given fraction of the template's tokens.

The join orders tokens by ascending corpus frequency and applies the filters from Xiao et al. (2008), none of which
introduces false negatives. For a template of t tokens with a minimum overlap of o:

- prefix filter: the first shared token must be among the template's first t - o + 1, so only those are indexed;
- length filter: the block must have at least o tokens;
- positional filter: both sets must have at least o tokens from the first shared token onward.

Words are runs of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import let
from tallyhouse.llm.license_templates import PHRASES, TEMPLATES
from tallyhouse.llm.runtime import materialize_rows, sanitized_text
from tallyhouse.operators.skew import ensure_min_parallelism

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are embedded in the query plan and broadcast. This limit allows several thousand templates.
MAX_TEMPLATE_TOKENS = 200_000


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses from labelled templates and phrases, given a containment threshold and a block size in words."""

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    containment: float = 0.8
    block_words: int = 128

    def __post_init__(self):
        sizes = [len(tokens) for _, tokens in self._token_sets]
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")
        if not sizes or not all(0 < size < self.block_words // 2 for size in sizes):
            raise ValueError(
                "there must be templates, each of two words or more and half a block at most"
            )
        if sum(sizes) > MAX_TEMPLATE_TOKENS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_TOKENS} template tokens at a time"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one result per input row, even if its `doc_id` is null or duplicated. Null text is treated as empty.

        doc_id, n_words
        n_base                 number of exact phrase matches
        first_word, last_word  zero-based word offsets of the first and last phrase match; null if there are none
        base_labels            distinct labels of the matched phrases, sorted and comma-separated; may be empty
        labels                 same as `base_labels`, plus the labels of the matched templates
        score                  highest containment among the template matches, or 0 if there are none
        """
        scanned = self._scan_words(docs)
        max_score = F.max("containment").alias("score")
        matched = (
            self._join(scanned)
            .groupBy("row")
            .agg(F.collect_set("label").alias("matched"), max_score)
        )
        return (
            scanned.drop("tokens")
            .join(matched, "row", "left")
            .select(
                "doc_id",
                "n_words",
                F.size("phrases").cast("long").alias("n_base"),
                F.array_min("phrases.start").alias("first_word"),
                F.array_max("phrases.start").alias("last_word"),
                _join_labels(F.col("phrases.label")).alias("base_labels"),
                _join_labels(
                    F.concat("phrases.label", F.coalesce("matched", F.array()))
                ).alias("labels"),
                F.coalesce("score", F.lit(0.0)).alias("score"),
            )
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return all matching block-template pairs.

        The columns are `doc_id`, `first_word` (block offset), `label`, `template` (template index) and `containment`.
        """
        return self._join(self._scan_words(docs)).drop("row")

    @cached_property
    def _token_sets(self) -> list[tuple[str, list[str]]]:
        return [
            (label, sorted({" ".join(bigram) for bigram in pairwise(_words(template))}))
            for label, templates in self.templates.items()
            for template in templates
        ]

    def _scan_words(self, docs: DataFrame) -> DataFrame:
        """Extract phrase matches and tokens in one pass. Only template tokens are kept, since no others can match."""
        vocabulary = sorted(
            {token for _, tokens in self._token_sets for token in tokens}
        )
        phrases = {
            tuple(_words(phrase)): label for phrase, label in self.phrases.items()
        }
        leading_words = sorted(
            {token.split(" ")[0] for token in vocabulary}
            | {words[0] for words in phrases}
        )

        def extract_matches(words: Column, starts: Column) -> Column:
            def token_at(start: Column) -> Column:
                token = F.concat(
                    F.get(words, start), F.lit(" "), F.get(words, start + 1)
                )
                return F.struct(start.alias("start"), token.alias("token"))

            def find_phrase(phrase: Sequence[str], label: str) -> Column:
                def matches_at(start: Column) -> Column:
                    return reduce(
                        Column.__and__,
                        [
                            F.get(words, start + i) == word
                            for i, word in enumerate(phrase)
                        ],
                    )

                label_col = F.lit(label).alias("label")
                return F.transform(
                    F.filter(starts, matches_at),
                    lambda pos: F.struct(pos.alias("start"), label_col),
                )

            phrase_matches = F.concat(
                F.array(),
                *[find_phrase(phrase, label) for phrase, label in phrases.items()],
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                phrase_matches.cast("array<struct<start: long, label: string>>").alias(
                    "phrases"
                ),
                F.filter(
                    F.transform(starts, token_at), lambda x: x["token"].isin(vocabulary)
                ).alias("tokens"),
            )

        def scan_document(words: Column) -> Column:
            candidate_starts = F.transform(
                words,
                lambda word, pos: F.when(word.isin(leading_words), pos).otherwise(-1),
            )
            return let(
                F.array_remove(candidate_starts, -1),
                lambda starts: extract_matches(words, starts),
            )

        lowercase_text = F.translate(
            sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
        )
        scan_result = let(
            F.regexp_extract_all(lowercase_text, F.lit(WORD), 0), scan_document
        ).alias("found")
        df = ensure_min_parallelism(docs.select("doc_id", "text"))
        df = df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            scan_result,
        )
        return materialize_rows(df).select("row", "doc_id", "found.*")

    def _join(self, scanned: DataFrame) -> DataFrame:
        occurrences = scanned.select("row", "doc_id", F.inline("tokens"))
        frequencies = materialize_rows(
            occurrences.groupBy("token").agg(F.count("*").alias("frequency"))
        )
        sorted_tokens = F.sort_array(F.collect_set(F.struct("frequency", "token")))

        stride = self.block_words // 2
        aligned_start = F.expr(f"start div {stride} * {stride}")
        first_word = F.explode(F.array(aligned_start - stride, aligned_start)).alias(
            "first_word"
        )
        blocks = (
            occurrences.select("*", first_word)
            .where(
                (F.col("first_word") >= 0)
                & (F.col("start") + 1 < F.col("first_word") + 2 * stride)
            )
            .join(F.broadcast(frequencies), "token")
            .groupBy("row", "doc_id", "first_word")
            .agg(sorted_tokens["token"].alias("block"))
            .select("*", F.posexplode("block").alias("in_block", "token"))
        )
        min_overlap = F.col("needed")
        prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
        prefix_index = (
            self._template_tokens(scanned.sparkSession)
            .join(F.broadcast(frequencies), "token", "left")
            .groupBy("template", "label", "needed")
            .agg(sorted_tokens["token"].alias("tokens"))
            .select("*", F.posexplode(prefix).alias("in_template", "token"))
        )

        length_filter = F.size("block") >= min_overlap
        positional_filter = (
            F.least(
                F.size("block") - F.col("in_block"),
                F.size("tokens") - F.col("in_template"),
            )
            >= min_overlap
        )
        overlap = F.array_intersect("block", "tokens")
        candidates = blocks.join(F.broadcast(prefix_index), "token").where(
            length_filter & positional_filter
        )
        # The join emits each pair once per shared prefix token. Deduplicate by keeping the first shared token.
        verified = candidates.where(
            (F.get(overlap, 0) == F.col("token")) & (F.size(overlap) >= min_overlap)
        )
        containment = (F.size(overlap) / F.size("tokens")).alias("containment")
        return verified.select(
            "row", "doc_id", "first_word", "label", "template", containment
        )

    def _template_tokens(self, spark: SparkSession) -> DataFrame:
        threshold = Fraction(self.containment).limit_denominator(10**6)
        templates = [
            F.struct(
                F.lit(template_idx),
                F.lit(label),
                F.lit(ceil(threshold * len(tokens))),
                F.lit("\n".join(tokens)),
            )
            for template_idx, (label, tokens) in enumerate(self._token_sets)
        ]
        df = (
            spark.range(1)
            .select(F.inline(F.array(*templates)))
            .toDF("template", "label", "needed", "token")
        )
        return df.withColumn("token", F.explode(F.split("token", "\n")))


def _words(text: str) -> list[str]:
    return re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
