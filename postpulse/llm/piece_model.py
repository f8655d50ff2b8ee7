"""Parse a SentencePiece model file into arrays and look up its pieces by hash."""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from postpulse.llm.arrays import ODD_MULTIPLIER

# Represents a space inside pieces.
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

_FILTER_BITS, _DIRECTORY_BITS = 20, 17


class PieceModel(NamedTuple):
    """The model data needed for encoding and decoding. A piece's id is its index."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    drops_leading_space: bool
    serialized: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Models with user-defined or unused pieces are rejected."""
        model = _fields(serialized)
        entries = [_fields(entry) for entry in model[1]]
        trainer_spec, normalizer_spec = (
            _fields(b"".join(model[field])) for field in (2, 3)
        )
        pieces = [entry[1][-1].decode() for entry in entries]
        scores = [
            struct.unpack("<f", [bytes(4), *entry[2]][-1])[0] for entry in entries
        ]
        kinds = [[NORMAL, *entry[3]][-1] for entry in entries]
        model_type = [UNIGRAM, *trainer_spec[3]][-1]
        if model_type not in (UNIGRAM, BPE) or not set(kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are read."
            )
        vocab = {
            piece for piece, kind in zip(pieces, kinds, strict=True) if kind == NORMAL
        }
        if not vocab or not set("".join(vocab)) <= vocab:
            raise ValueError("Every character of a piece must be a piece itself.")
        adds_prefix, collapses_spaces = (
            [1, *normalizer_spec[field]][-1] for field in (3, 4)
        )
        drops_space = bool(adds_prefix or collapses_spaces)
        is_bpe = model_type == BPE
        return cls(
            pieces, np.array(scores), np.array(kinds), is_bpe, drops_space, serialized
        )

    @property
    def unknown_id(self) -> int:
        return int(np.flatnonzero(self.kinds == UNKNOWN)[0])

    def normal_pieces(self) -> dict[str, int]:
        """Map each piece that can match text to its id."""
        return {
            self.pieces[id_]: id_
            for id_ in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    def byte_values(self) -> dict[int, int]:
        """Map the ids of any byte-fallback pieces, such as `<0x0A>`, to their byte values."""
        ids = np.flatnonzero(self.kinds == BYTE).tolist()
        return {id_: int(self.pieces[id_][1:-1], 16) for id_ in ids}


class PieceHashIndex:
    """An index of pieces, sorted by a polynomial hash of their characters.

    Appending a character to a string gives the hash `hash * ODD_MULTIPLIER + code(character)`, so
    the hashes of all substrings ending at one position can be computed from the previous position's.
    """

    def __init__(self, model: PieceModel):
        vocab = model.normal_pieces()
        self.hashes = np.zeros(len(model.pieces), np.uint64)
        self.lengths = np.ones(len(model.pieces), np.int64)
        multiplier = int(ODD_MULTIPLIER)
        for piece, id_ in vocab.items():
            piece_hash = 0
            for char in piece:
                piece_hash = (piece_hash + ord(char) + 1) * multiplier % (1 << 64)
            self.hashes[id_], self.lengths[id_] = piece_hash, len(piece)
        self.longest = int(self.lengths.max())
        self._shifts = ODD_MULTIPLIER ** self.lengths.astype(np.uint64)
        self._ids = np.array(
            sorted(vocab.values(), key=self.hashes.__getitem__), np.int32
        )
        self._keys = self.hashes[self._ids]
        # Store the start offset of each hash prefix so that a lookup takes only a probe or two.
        prefixes = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys[:-1], prefixes).astype(np.int32)
        # Most substrings are not pieces; a prefilter on the high bits rejects them without a search.
        self._may_exist = np.zeros(1 << _FILTER_BITS, bool)
        self._may_exist[self._keys >> 64 - _FILTER_BITS] = True

    @staticmethod
    def code(code_points: np.ndarray) -> np.ndarray:
        return (code_points.astype(np.uint64) + 1) * ODD_MULTIPLIER

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a piece, and the matching piece ids."""
        candidates = np.flatnonzero(
            self._may_exist.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
        )
        probes = hashes.take(candidates)
        slots = self._directory.take((probes >> 64 - _DIRECTORY_BITS).view(np.int64))
        targets = np.minimum(probes, self._keys[-1])
        pending = np.flatnonzero(self._keys.take(slots) < targets)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < targets[pending]]
        hits = np.flatnonzero(self._keys.take(slots) == probes)
        return candidates.take(hits), self._ids.take(slots.take(hits))

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash of each concatenated pair of pieces."""
        return self.hashes.take(left) * self._shifts.take(right) + self.hashes.take(
            right
        )


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields
