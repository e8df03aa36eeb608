"""Tokenization with dictionary encoding, so that expensive work runs once per distinct word in a batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    sum_lists,
)

NOT_ALPHANUMERIC = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `sizes` holds the word count of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, sizes: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), sizes)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        words = lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(non_empty),
            sum_lists(non_empty, lists.value_lengths().to_numpy()),
        )

    def refine(self, subwords: "Words") -> "Words":
        """Replace each word with its subwords, given the subwords of every vocabulary entry."""
        counts = subwords.sizes[self.codes]
        indices = concat_ranges(sizes_to_offsets(subwords.sizes)[self.codes], counts)
        return Words(
            subwords.vocabulary, subwords.codes[indices], sum_lists(counts, self.sizes)
        )

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists for each text's words, given one list per vocabulary entry."""
        by_word = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(sizes_to_offsets(self.sizes)), by_word.values
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.of_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_terms(texts: pa.Array, separator: str = NOT_ALPHANUMERIC) -> Words:
    """Split texts into lowercase terms, by default sequences of Unicode letters and digits."""
    words = split_words(texts)
    return words.refine(
        Words.of_lists(
            pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), separator)
        )
    )


def split_texts(
    texts: pa.Array,
    find_splits: Callable[[np.ndarray], np.ndarray],
    looks_ahead: bool = False,
) -> Words:
    """Split texts losslessly. `find_splits` takes their concatenated bytes and returns the split offsets.

    Set `looks_ahead` if it uses one byte of lookahead. A split before a text's last byte would then depend on the
    next text, so it is skipped.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(data)] = True
    if looks_ahead:
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words.of(tokens, np.diff(np.searchsorted(boundaries, offsets)))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets into it."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def pad_with_spaces(words: pa.Array) -> pa.Array:
    """Pad each word with a space on both sides so that n-grams capture word boundaries."""
    return pc.binary_join_element_wise("", words, "", " ")


def term_counts(
    codes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, code and count of each distinct word per text, sorted by text index and code."""
    pairs, counts = np.unique(parent_indices(sizes) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
