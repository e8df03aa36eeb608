"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length are processed together, one character at a time. The hashes of all substrings ending at that
position are looked up in the sorted piece keys, and a vectorised argmax selects each word's best last piece, which
is stored as its backpointer.
"""

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, slice_by_size
from tallyhouse.llm.piece_vocabulary import NO_PIECE, MergeVocabulary, PieceVocabulary

INSIDE_PIECE = -2
# Not a valid code point, so no piece can extend into a word's padding.
PADDING = np.uint32(0x110000)
# Longer words are rare, so they are padded to a power of two to allow batching.
UNPADDED_LENGTH = 16
STEP_CHARACTERS = 1 << 17
WINDOW, OVERLAP = 512, 128


def segment(
    vocabulary: PieceVocabulary, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Segment concatenated words of the given `lengths`, returning one value per character as in `viterbi`."""
    starts = sizes_to_offsets(lengths)[:-1]
    piece_ids = np.empty(len(code_points), np.int32)
    widths = np.where(
        lengths > UNPADDED_LENGTH, 2 ** np.ceil(np.log2(lengths)).astype(int), lengths
    )
    is_long = (lengths > WINDOW) & isinstance(vocabulary, MergeVocabulary)
    for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
        piece_ids[start:end] = _segment_in_windows(vocabulary, code_points[start:end])
    for width in np.unique(widths[~is_long]):
        bucket = np.flatnonzero(widths == width)
        for batch in (
            bucket[part] for part in slice_by_size(widths[bucket], STEP_CHARACTERS)
        ):
            positions = starts[batch, None] + np.arange(width)
            in_word = np.arange(width) < lengths[batch, None]
            words = np.where(in_word, code_points.take(positions, mode="clip"), PADDING)
            piece_ids[positions[in_word]] = viterbi(vocabulary, words)[in_word]
    return piece_ids


def viterbi(vocabulary: PieceVocabulary, words: np.ndarray) -> np.ndarray:
    """Segment words of equal length, given as a matrix of code points.

    For each character, return the id of the piece ending there, `NO_PIECE` if it is unknown, or else `INSIDE_PIECE`.
    """
    n_words, length = words.shape
    rows = np.arange(n_words)
    # Column j describes the best path through the first j characters: its score, last piece and that piece's width.
    best_score = np.zeros((n_words, length + 1))
    last_piece = np.full((n_words, length + 1), NO_PIECE, np.int32)
    width = np.zeros((n_words, length + 1), np.int16)
    hashes = np.zeros((n_words, 0), np.uint64)
    for end in range(1, length + 1):
        begin = max(end - vocabulary.longest, 0)
        prefix_hashes = np.hstack([hashes, np.zeros((n_words, 1), np.uint64)])[
            :, begin - end :
        ]
        hashes = vocabulary.extend(prefix_hashes, words[:, end - 1, None])
        pieces = vocabulary.probe(hashes)
        is_candidate = (pieces != NO_PIECE) | (np.arange(begin, end) == end - 1)
        step_scores = np.full(pieces.shape, -np.inf)
        step_scores[is_candidate] = vocabulary.step_scores(
            last_piece[:, begin:end][is_candidate], pieces[is_candidate]
        )
        path_scores = best_score[:, begin:end] + step_scores
        best = path_scores.argmax(axis=1)
        best_score[:, end], last_piece[:, end], width[:, end] = (
            path_scores[rows, best],
            pieces[rows, best],
            end - begin - best,
        )

    piece_ids = np.full(words.shape, INSIDE_PIECE, np.int32)
    ends = np.full(n_words, length)
    while len(rows):
        piece_ids[rows, ends - 1] = last_piece[rows, ends]
        ends = ends - width[rows, ends]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return piece_ids


def _segment_in_windows(vocabulary: MergeVocabulary, word: np.ndarray) -> np.ndarray:
    """Segment a very long word in overlapping windows, merging their paths at a matching piece.

    This is exact for BPE, where only adjacent pieces must be compatible. In a run of one repeated character, a window
    may be misaligned with the current path. It is then recomputed from one of that path's piece boundaries.
    """
    stride = WINDOW - OVERLAP
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(word, np.full(WINDOW, PADDING)), WINDOW
    )
    unique_windows = np.unique(windows[: len(word) : stride], axis=0)
    paths = segment(
        vocabulary, unique_windows.ravel(), np.full(len(unique_windows), WINDOW)
    ).reshape(unique_windows.shape)
    path_cache = {window.tobytes(): path for window, path in zip(unique_windows, paths)}
    piece_ids = np.resize(path_cache[windows[0].tobytes()], len(word) + WINDOW)
    end = WINDOW
    while end < len(word):
        overlap_start = end - OVERLAP
        for start in (
            overlap_start // stride * stride,
            overlap_start
            + 1
            + int(np.argmax(piece_ids[overlap_start:end] != INSIDE_PIECE)),
        ):
            if (key := windows[start].tobytes()) not in path_cache:
                path_cache[key] = viterbi(vocabulary, windows[start][None])[0]
            matches = np.flatnonzero(
                (path_cache[key][: end - start] == piece_ids[start:end])
                & (piece_ids[start:end] >= 0)
            )
            if len(matches):
                end = start + WINDOW
                piece_ids[start + matches[0] : end] = path_cache[key][matches[0] :]
                break
        else:
            return viterbi(vocabulary, word[None])[0]
    return piece_ids[: len(word)]
