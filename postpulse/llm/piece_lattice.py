"""Batched Viterbi segmentation of words into SentencePiece pieces.

Words of equal length are batched into a matrix and processed one character at a time. At each
position, the hashes of all substrings ending there are looked up in the sorted piece index, and a
maximum over the matches gives each word's best score and backpointer.

Unigram scores are log probabilities, so the best path is the segmentation. BPE scores are merge
ranks, and maximising their sum does not reproduce BPE merging. However, a sequence of pieces is a
valid BPE tokenization if and only if each adjacent pair, tokenized on its own, yields that pair
(Berglund and van der Merwe, 2023). For BPE models the lattice disallows all other transitions,
which leaves one path to every position, and the ids match those of the SentencePiece library.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from postpulse.llm.arrays import ODD_MULTIPLIER, lengths_to_offsets
from postpulse.llm.piece_model import NORMAL, PieceHashIndex, PieceModel

_CHARS_PER_BATCH = 1 << 17
# Above this length, too few words share a length for numpy vectorisation to pay off.
_MAX_BATCHED_WORD_LENGTH = 1_000
_MEMO_BITS = 20
# The SentencePiece library scores an unknown character this far below the minimum piece score.
_UNKNOWN_PENALTY = 10


class Lattice:
    def __init__(self, model: PieceModel):
        self._keys = PieceHashIndex(model)
        self._unknown = model.unknown_id
        self._scores = model.scores.copy()
        self._scores[self._unknown] = (
            model.scores[model.kinds == NORMAL].min() - _UNKNOWN_PENALTY
        )
        self._merges = _MergeOrder(model, self._keys) if model.is_bpe else None

    def segment(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character of the concatenated words, or -1."""
        codes = self._keys.code(code_points)
        starts = lengths_to_offsets(lengths)[:-1]
        piece_ids = np.empty(len(codes), np.int32)
        for length in np.unique(lengths).tolist():
            bucket_starts = starts[lengths == length]
            batch_size = _CHARS_PER_BATCH // length
            forward = self._forward
            if length > _MAX_BATCHED_WORD_LENGTH:
                batch_size, forward = 1, self._forward_alone
            for offset in range(0, len(bucket_starts), batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + bucket_starts[offset : offset + batch_size]
                )
                piece_ids[positions] = self._trace_back(forward(codes[positions]))
        return piece_ids

    def _forward(self, codes: np.ndarray) -> np.ndarray:
        """Return backpointers: the last piece on the best path to each position of each word."""
        length, num_words = codes.shape
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self._unknown, np.int32)
        hashes = np.empty((0, num_words), np.uint64)
        word_idx = np.arange(num_words)
        for end in range(1, length + 1):
            # Row k holds the hashes of the substrings of length k + 1 that end at this position.
            extended_hashes = (
                hashes[: self._keys.longest - 1] * ODD_MULTIPLIER + codes[end - 1]
            )
            hashes = np.concatenate([codes[end - 1 : end], extended_hashes])
            piece_ids = np.full(hashes.size, -1, np.int32)
            piece_ids[:num_words] = self._unknown
            np.put(piece_ids, *self._keys.find(hashes.ravel()))

            edges = np.flatnonzero(piece_ids >= 0)
            sources = edges + (end - 1 - 2 * (edges // num_words)) * num_words
            if self._merges:
                is_allowed = self._merges.keeps_apart(
                    backpointers.take(sources), piece_ids[edges]
                )
                edges = edges[is_allowed]
                sources = sources[is_allowed]
            scores = np.full(hashes.shape, -np.inf)
            np.put(
                scores,
                edges,
                best_scores.take(sources) + self._scores[piece_ids[edges]],
            )
            # Break ties in favour of the longest final piece.
            best_edges = (
                len(scores) - 1 - scores[::-1].argmax(axis=0)
            ) * num_words + word_idx
            best_scores[end], backpointers[end] = (
                scores.take(best_edges),
                piece_ids[best_edges],
            )
        return backpointers[1:]

    def _forward_alone(self, codes: np.ndarray) -> np.ndarray:
        """Run the forward pass for one word, looking up all positions before iterating."""
        hashes = codes.ravel()
        matches = np.full((self._keys.longest, len(codes)), -1, np.int32)
        matches[0] = self._unknown
        for offset, piece_ids in enumerate(matches):
            np.put(piece_ids[offset:], *self._keys.find(hashes))
            hashes = hashes[:-1] * ODD_MULTIPLIER + codes.ravel()[offset + 1 :]

        @cache
        def is_valid_transition(left: int, right: int) -> bool:
            return (
                not self._merges
                or self._merges.keeps_apart(*np.array([[left], [right]]))[0]
            )

        best_scores = [0.0]
        backpointers = [self._unknown]
        piece_scores = self._scores.tolist()
        for candidates in matches.T:
            best_score, _, best_id = max(
                (best_scores[-length] + piece_scores[piece_id], length, piece_id)
                for length, piece_id in enumerate(candidates.tolist(), 1)
                if piece_id >= 0
                and is_valid_transition(backpointers[-length], piece_id)
            )
            best_scores.append(best_score)
            backpointers.append(best_id)
        return np.array(backpointers[1:], np.int32)[:, None]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        best_paths = np.full_like(backpointers, -1)
        word_idx = np.arange(backpointers.shape[1])
        ends = np.full(backpointers.shape[1], len(backpointers) - 1)
        while len(word_idx):
            piece_ids = best_paths[ends, word_idx] = backpointers[ends, word_idx]
            ends = ends - self._keys.lengths[piece_ids]
            word_idx = word_idx[ends >= 0]
            ends = ends[ends >= 0]
        return best_paths


class _MergeOrder:
    """The sequence of BPE merges that builds each piece from its characters.

    Stores the score of the next merge and the leftmost and rightmost pieces at every step.
    """

    def __init__(self, model: PieceModel, keys: PieceHashIndex):
        self._keys = keys
        self._scores = model.scores
        self._unknown = model.unknown_id
        shape = len(model.pieces), keys.longest
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._arises = np.arange(len(model.pieces)) == self._unknown
        self._memo: np.ndarray | None = None
        vocab = model.normal_pieces()
        scores = model.scores.tolist()
        for piece, id_ in vocab.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first[id_, step], self._last[id_, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                pairs = enumerate(map(str.__add__, parts, parts[1:]))
                merges = [
                    (-scores[vocab[pair]], idx) for idx, pair in pairs if pair in vocab
                ]
                if not merges:
                    break
                rank, idx = min(merges)
                self._next_score[id_, step] = -rank
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self._arises[id_] = len(parts) == 1

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether applying BPE to each pair's characters reproduces that pair.

        The same pairs recur frequently, so results are memoised in a fixed-size hash table.
        """
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (pair_keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges, best and leftmost first, rejecting pairs that merge across the boundary."""
        is_valid = self._arises[right]
        rows = np.flatnonzero(
            is_valid & (left != self._unknown) & (right != self._unknown)
        )
        # Each piece's current merge step is an index into the flattened tables.
        left_idx, right_idx = (
            side[rows] * np.int64(self._keys.longest) for side in (left, right)
        )
        while len(rows):
            left_scores = self._next_score.take(left_idx)
            right_scores = self._next_score.take(right_idx)
            hashes = self._keys.joined(
                self._last.take(left_idx), self._first.take(right_idx)
            )
            hits, piece_ids = self._keys.find(hashes)
            cross_scores = self._scores.take(piece_ids)
            rejected = hits[
                (cross_scores > left_scores.take(hits))
                & (cross_scores >= right_scores.take(hits))
            ]
            is_active = np.maximum(left_scores, right_scores) > -np.inf
            is_valid[rows[rejected]] = is_active[rejected] = False
            active_idx, advance_left = (
                np.flatnonzero(is_active),
                left_scores >= right_scores,
            )
            next_state = rows, left_idx + advance_left, right_idx + ~advance_left
            rows, left_idx, right_idx = (array.take(active_idx) for array in next_state)
        return is_valid
