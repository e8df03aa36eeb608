"""Subword encoding with a public tokenizer, deduplicating words so that each is tokenized only once."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import slice_by_size
from tallyhouse.llm.words import Words, split_texts

MAX_CACHE_BYTES = 40 << 20
CALL_BYTES = 1 << 16

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Leading bytes of UTF-8 characters that a tokenizer might treat as whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's 12,345.\n\n  Two,\twords. -\r\n(Élan)  \u00a0x \u0301y!\nEnd "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class WordTokenCache:
    """Cache of token ids by word that stops growing once it reaches `MAX_CACHE_BYTES`.

    Entries are never evicted, since the first words seen tend to be the most frequent.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. `words` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        misses = np.setdiff1d(
            np.arange(len(words)), input_indices[hits], assume_unique=True
        )
        encoded = self._encode(words.take(misses)) if len(misses) else self._ids[:0]
        ids = pa.concat_arrays([self._ids.take(hits), encoded])
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, encoded])
        return ids.take(np.argsort(np.concatenate([input_indices[hits], misses])))


class SubwordEncoder:
    """Encoder that splits texts at pre-token boundaries and encodes the parts with a `tokenizers` JSON file.

    The ids match those from encoding the whole text. This is checked on a probe text, and a tokenizer that fails is
    rejected. Broadcast the encoder so that executors need no copy of the file and workers reuse the cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the pre-tokens of {path} do not end where white space begins a word"
            )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        parts, ids = self.encode_parts(texts)
        return parts.concatenate(ids)

    def encode_parts(self, texts: pa.Array) -> tuple[Words, pa.ListArray]:
        """Split texts at `pre_token_starts` and return the parts with the token ids of each distinct part."""
        parts = split_texts(texts, pre_token_starts, looks_ahead=True)
        subparts = split_texts(parts.vocabulary, _find_trailing_punctuation)
        return parts, subparts.concatenate(self._memo.ids(subparts.vocabulary))

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Intended for small batches of short texts."""
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_each)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        id_chunks = []
        for chunk in slice_by_size(pc.binary_length(words).to_numpy(), CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                words[chunk].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_chunks)


def pre_token_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of the last whitespace character before each word.

    Each boundary depends only on that character and the next one.
    """
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    return candidates[
        _IS_BLANK[data[candidates]] & ~_MAY_BE_SPACE[data[candidates + 1]]
    ]


def _find_trailing_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of commas and periods that follow a letter.

    Splitting there avoids caching punctuated variants of the same word.
    """
    preceding_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return preceding_offsets[_IS_LETTER[data[preceding_offsets]]] + 1
