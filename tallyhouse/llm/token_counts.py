"""Incremental token counts that are updated after edits without re-encoding the whole text.

Each document stores a segment tree. Its leaves are runs of whole pre-tokens, and every node holds the character and
token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes them and updates
their ancestors. The root always holds the document's exact count.

Rows are processed independently, without a shuffle, so null ids and duplicate rows need no special handling.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, sum_lists
from tallyhouse.llm.runtime import Columns, with_text_columns
from tallyhouse.llm.subwords import SubwordEncoder, pre_token_starts

Edit = tuple[int, int, str]

LEAF_WORDS = 32
# A leaf boundary depends on the two characters that follow it.
BOUNDARY_CONTEXT = 2

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
COUNT_COLUMNS = "n_tokens long, token_tree binary"
EDIT_COLUMNS = f"text string, {COUNT_COLUMNS}, n_edits long, reencoded_chars long"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Add `n_tokens` and the `token_tree` to store with the text, replacing any existing columns with those names.

    A null or empty text has no tokens.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(SubwordEncoder(tokenizer_path))
    return with_text_columns(
        docs, partial(_build_token_trees, encoder, leaf_words), COUNT_COLUMNS
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: Column,
    tokenizer_path: str,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Apply each row's `EDITS_TYPE` list, in order, to the output of `count_tokens` or of earlier edits.

    An edit replaces `length` characters from `start`, a zero-based offset into the text after the preceding edits.
    Ranges are clamped to the text, null fields default to 0 or the empty string, and a null list applies no edits.
    `text`, `n_tokens` and `token_tree` are updated, so a null text becomes empty. `n_edits` and `reencoded_chars`
    report the work done. A tree that is null or does not match the text length is rebuilt.
    """
    return _edit_documents(
        counted_docs,
        tokenizer_path,
        leaf_words,
        _parse_edit_lists,
        edits.cast(EDITS_TYPE),
    )


def replace_matches(
    counted_docs: DataFrame,
    pattern: str,
    replacement: str,
    tokenizer_path: str,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Replace each match of a Python regular expression, updating the same columns as `apply_edits`."""
    return _edit_documents(
        counted_docs,
        tokenizer_path,
        leaf_words,
        partial(_edits_from_matches, re.compile(pattern), replacement),
    )


class SegmentTree:
    """Character and token count sums, stored as two rows in binary heap order: node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of character and token counts, padded with empty leaves to a power of two."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), "<u4"))
        tree.update(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "SegmentTree":
        return cls(np.frombuffer(serialized, "<u4").reshape(2, -1).copy())

    @property
    def chars(self) -> int:
        return int(self.sums[0, 1])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at `position`."""
        char_counts, node, start = self.sums[0], 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + char_counts[node]:
                start += int(char_counts[node])
                node += 1
        return node - self.leaves, start, start + int(char_counts[node])

    def update(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves from `first_leaf` and recompute their ancestors' sums."""
        low = self.leaves + first_leaf
        high = self.leaves + first_leaf + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )

    def splice(
        self, first_leaf: int, last_leaf: int, leaves: np.ndarray
    ) -> "SegmentTree":
        """Replace `first_leaf` through `last_leaf` with `leaves`, building a new tree only if they do not fit."""
        spare_slots = last_leaf + 1 - first_leaf - leaves.shape[1]
        if spare_slots < 0:
            old_leaves = self.sums[:, self.leaves :]
            spliced = np.hstack(
                [old_leaves[:, :first_leaf], leaves, old_leaves[:, last_leaf + 1 :]]
            )
            return SegmentTree.over(spliced[:, spliced[0] > 0])
        self.update(
            first_leaf, np.hstack([leaves, np.zeros((2, spare_slots), leaves.dtype)])
        )
        return self


class _EditableDocument:
    """A text and its segment tree, kept in sync as edits are applied."""

    def __init__(
        self,
        text: str,
        serialized_tree: bytes | None,
        encoder: SubwordEncoder,
        leaf_words: int,
    ):
        self.text = text
        self.encoder = encoder
        self.leaf_words = leaf_words
        self.reencoded_chars = 0
        self.tree = SegmentTree.from_bytes(serialized_tree) if serialized_tree else None
        if self.tree is None or self.tree.chars != len(text):
            self.tree = SegmentTree.over(self._encode(text, 1))

    def edit(self, start: int, length: int, replacement: str) -> None:
        text_length = len(self.text)
        start, end = (
            min(max(offset, 0), text_length)
            for offset in (start, start + max(length, 0))
        )
        first_leaf, region_start, _ = self.tree.locate(max(start - BOUNDARY_CONTEXT, 0))
        last_leaf, _, region_end = self.tree.locate(min(end, max(text_length - 1, 0)))
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.tree = self.tree.splice(
            first_leaf, last_leaf, self._encode(region, last_leaf + 1 - first_leaf)
        )

    def _encode(self, region: str, n_slots: int) -> np.ndarray:
        """Encode a region into at most `n_slots` leaves, or more if they would exceed twice the target leaf size."""
        data = region.encode()
        boundaries = pre_token_starts(np.frombuffer(data, np.uint8))
        step = len(boundaries) // n_slots + 1
        step = step if step <= 2 * self.leaf_words else self.leaf_words
        leaf_texts = [
            data[begin:end].decode()
            for begin, end in pairwise([0, *boundaries[step::step], len(data)])
        ]
        self.reencoded_chars += len(region)
        return np.array([list(map(len, leaf_texts)), self.encoder.count(leaf_texts)])


def _build_token_trees(encoder: Broadcast, leaf_words: int, texts: pa.Array) -> Columns:
    parts, ids = encoder.value.encode_parts(texts)
    leaf_counts = -(-parts.sizes // leaf_words)
    parts_per_leaf = np.minimum(
        np.repeat(parts.sizes, leaf_counts)
        - concat_ranges(0, leaf_counts) * leaf_words,
        leaf_words,
    )
    part_lengths = pc.utf8_length(parts.vocabulary), ids.value_lengths()
    sums = np.stack(
        [
            sum_lists(lengths.to_numpy()[parts.codes], parts_per_leaf)
            for lengths in part_lengths
        ]
    )
    trees = [
        SegmentTree.over(sums[:, begin:end])
        for begin, end in pairwise(sizes_to_offsets(leaf_counts))
    ]
    return _tree_columns(trees)


def _tree_columns(trees: Sequence[SegmentTree]) -> dict[str, list]:
    return {
        "n_tokens": [tree.tokens for tree in trees],
        "token_tree": [tree.sums.tobytes() for tree in trees],
    }


def _edit_documents(
    counted_docs: DataFrame,
    tokenizer_path: str,
    leaf_words: int,
    get_edits: Callable[..., Iterable[list[Edit]]],
    *inputs: Column,
) -> DataFrame:
    encoder = counted_docs.sparkSession.sparkContext.broadcast(
        SubwordEncoder(tokenizer_path)
    )

    def edit_batch(
        texts: pa.Array, trees: pa.Array, *extra_arrays: pa.Array
    ) -> Columns:
        documents = []
        n_edits = []
        texts = texts.to_pylist()
        for text, tree, edits in zip(
            texts, trees.to_pylist(), get_edits(texts, *extra_arrays)
        ):
            document = _EditableDocument(text, tree, encoder.value, leaf_words)
            for edit in edits:
                document.edit(*edit)
            documents.append(document)
            n_edits.append(len(edits))
        return _tree_columns([document.tree for document in documents]) | {
            "text": [document.text for document in documents],
            "n_edits": n_edits,
            "reencoded_chars": [document.reencoded_chars for document in documents],
        }

    return with_text_columns(
        counted_docs, edit_batch, EDIT_COLUMNS, F.col("token_tree"), *inputs
    )


def _parse_edit_lists(_: list[str], lists: pa.Array) -> Iterable[list[Edit]]:
    for edits in lists.to_pylist():
        yield [
            (edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "")
            for edit in edits or []
            if edit
        ]


def _edits_from_matches(
    pattern: re.Pattern, replacement: str, texts: list[str]
) -> Iterable[list[Edit]]:
    for text in texts:
        # Reverse the matches so that an edit does not shift the offsets of the remaining ones.
        yield [
            (match.start(), len(match[0]), match.expand(replacement))
            for match in pattern.finditer(text)
        ][::-1]
