"""Text signals used by the quality rules, computed per row with native column expressions.

Words are delimited by ASCII whitespace. Time complexity is O(n log n) for a text of n words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import let
from tallyhouse.llm.runtime import sanitized_text

SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def with_signals(docs: DataFrame, column: str = "signals") -> DataFrame:
    """Add or replace `column` with a struct of quality signals. A null text is treated as empty, with all counts 0.

    n_words         words
    word_chars      code points in words
    n_symbols       characters in `SYMBOLS`
    n_lines         non-blank lines, split on line feeds
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a five-word window that occurs more than once, including its first occurrence
    n_stutters      words equal to the previous word
    n_exclamations  exclamation marks
    n_shouted       runs of two or more uppercase letters
    base_failed     whether there are fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` are repeated
    """
    return docs.withColumn(
        column,
        let(
            sanitized_text(),
            lambda text: let(
                _word_hashes(text), lambda words: _compute_signals(text, words)
            ),
        ),
    )


def _word_hashes(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD), 0), lambda word: F.xxhash64(word)
    )


def _compute_signals(text: Column, words: Column) -> Column:
    def build_struct(lines: Column, n_repeat_words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - _count_occurrences(text, SPACE),
            "n_symbols": _count_occurrences(text, SYMBOLS),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": n_repeat_words,
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_exclamations": _count_occurrences(text, "!"),
            "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
        }
        base_failed = (F.size(words) < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * F.size(words).cast("long")
        )
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*fields, base_failed.alias("base_failed"))

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""
    )
    return let(
        non_blank_lines,
        lambda lines: let(
            _count_repeated_words(words),
            lambda n_repeated: build_struct(lines, n_repeated),
        ),
    )


def _count_occurrences(text: Column, ascii_characters: str) -> Column:
    n_bytes = F.octet_length(text)
    return sum(
        n_bytes - F.octet_length(F.replace(text, F.lit(character)))
        for character in ascii_characters
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows. Windows are compared by 64-bit hash, and sorted only if any repeat."""

    def hash_window(first_word: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word,
            *[F.get(words, start + offset) for offset in range(1, WINDOW_WORDS)]
        )

    def count_words_in_duplicates(window_hashes: Column) -> Column:
        starts = let(
            F.sort_array(F.transform(window_hashes, lambda key, i: F.array(key, i))),
            _duplicate_window_starts,
        )
        has_duplicates = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return F.when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    return let(F.transform(first_words, hash_window), count_words_in_duplicates)


def _duplicate_window_starts(pairs: Column) -> Column:
    """Given sorted (hash, start) pairs, return the sorted start positions of windows with a duplicate hash."""

    def is_duplicate(pair: Column, i: Column) -> Column:
        return (F.get(pairs, i - 1)[0] == pair[0]) | (F.get(pairs, i + 1)[0] == pair[0])

    return F.sort_array(
        F.transform(F.filter(pairs, is_duplicate), lambda pair: pair[1])
    )


def _count_covered_words(starts: Column) -> Column:
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
