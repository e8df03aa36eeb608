"""Array-backed SentencePiece vocabularies for vectorized substring lookup and scoring."""

from collections.abc import Mapping

import numpy as np

from tallyhouse.llm.arrays import find_sorted_indices, mix64, take_or_default

NO_PIECE = -1
MERGE_CACHE_SLOTS = 1 << 21

_RADIX = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """Unigram vocabulary indexed by sorted polynomial hashes. A piece's score is independent of its context."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self.longest = max(map(len, ids))
        self.powers = np.cumprod(np.array([1] + [_RADIX] * self.longest, np.uint64))
        self.size = max(ids.values()) + 1
        self.hashes, self.lengths = np.zeros(self.size, np.uint64), np.zeros(
            self.size, np.int64
        )
        self.scores = np.full(self.size, -np.inf)
        for piece, piece_id in ids.items():
            char_hashes = mix64(np.fromiter(map(ord, piece), np.uint64))
            self.hashes[piece_id] = char_hashes @ self.powers[len(piece) - 1 :: -1]
            self.lengths[piece_id], self.scores[piece_id] = len(piece), scores[piece]
        self._sorted_ids = np.array(
            sorted(ids.values(), key=self.hashes.__getitem__), np.int32
        )
        self._sorted_keys = self.hashes[self._sorted_ids]
        self._neighbours = np.unique(
            [ord(a) << 21 | ord(b) for piece in ids for a, b in zip(piece, piece[1:])]
        )
        self._unknown_score = min(scores.values()) - 10

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning `NO_PIECE` where there is no match."""
        indices = find_sorted_indices(self._sorted_keys, hashes)
        return np.where(indices >= 0, self._sorted_ids[indices], NO_PIECE)

    def extend(self, hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Extend each substring's rolling hash by one character."""
        return hashes * _RADIX + mix64(characters)

    def adjoin(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character bigram occurs in any piece. If it does not, every segmentation splits there."""
        return (
            find_sorted_indices(self._neighbours, left.astype(np.int64) << 21 | right)
            >= 0
        )

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the transition score for appending each piece or unknown character to a path ending in `prev_ids`."""
        return np.where(
            piece_ids == NO_PIECE, self._unknown_score, self.scores[piece_ids]
        )


class MergeVocabulary(PieceVocabulary):
    """BPE vocabulary, where scores only define merge priority.

    Maximizing the sum of these scores does not reproduce BPE. However, a sequence of pieces is the BPE segmentation of
    its text if and only if every adjacent pair is the BPE segmentation of its own text. A transition therefore scores
    0 if no merge crosses the pair's boundary and -inf otherwise, so only the BPE segmentation has a finite path score.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        super().__init__(ids, scores)
        # Merge history of each piece: the next merge's score and the first and last symbols at every step.
        self._next_merge = np.full((self.size, self.longest), -np.inf)
        self._first, self._last = np.zeros((2, self.size, self.longest), np.int32)
        self._reachable = np.zeros(self.size, bool)
        for piece, piece_id in ids.items():
            if all(character in ids for character in piece):
                self._reachable[piece_id] = self._trace(
                    piece_id, list(piece), ids, scores
                )
        self._verdicts: np.ndarray | None = None

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        is_valid = take_or_default(self._reachable, piece_ids, True)
        pair_indices = np.flatnonzero(
            is_valid & (piece_ids != NO_PIECE) & (prev_ids != NO_PIECE)
        )
        is_valid[pair_indices] = self._recall(
            prev_ids[pair_indices], piece_ids[pair_indices]
        )
        return np.where(is_valid, 0, -np.inf)

    def _trace(
        self,
        piece_id: int,
        symbols: list[str],
        ids: Mapping[str, int],
        scores: Mapping[str, float],
    ) -> bool:
        for step in range(len(symbols)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            self._next_merge[piece_id, step] = best_score = max(
                merge_scores, default=-np.inf
            )
            if best_score == -np.inf:
                break
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return len(symbols) == 1

    def _recall(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return `_stay_apart` for each pair, memoized in a fixed-size, direct-mapped cache."""
        if self._verdicts is None:
            self._verdicts = np.full(MERGE_CACHE_SLOTS, -1)
        keys = left.astype(np.int64) * self.size + right
        slots = (mix64(keys) % MERGE_CACHE_SLOTS).view(np.int64)
        cached = self._verdicts[slots]
        misses = np.flatnonzero(cached >> 1 != keys)
        self._verdicts[slots[misses]] = cached[misses] = keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return cached & 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order and return True where no merge crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_state = (left[pending], left_step[pending])
            right_state = (right[pending], right_step[pending])
            left_sym = self._last[left_state]
            right_sym = self._first[right_state]
            merged_ids = self.probe(
                self.hashes[left_sym] * self.powers[self.lengths[right_sym]]
                + self.hashes[right_sym]
            )
            boundary_score = np.where(
                merged_ids == NO_PIECE, -np.inf, self.scores[merged_ids]
            )
            left_score = self._next_merge[left_state]
            right_score = self._next_merge[right_state]
            # Ties go to the leftmost merge.
            is_valid[pending] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                is_valid[pending] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid
