"""Encode a text column to SentencePiece ids, and decode ids to text, without a shuffle.

Each block of texts is split into words wherever no piece spans two adjacent characters, which does
not affect the result. Each distinct word in the block is segmented once (`piece_lattice`), unless
the task has cached it from an earlier block. Only the model's character normalisation is delegated
to the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    to_list_array,
    to_string_array,
    get_string_buffers,
    lengths_to_offsets,
    is_utf8_start_byte,
)
from postpulse.llm.blocks import (
    BLOCK_BYTES,
    get_passthrough_columns,
    map_texts,
    broadcast_value,
    sanitize_text_column,
)
from postpulse.llm.piece_lattice import Lattice
from postpulse.llm.piece_model import SPACE_MARK, PieceModel
from postpulse.operators.columns import quoted

# Common words appear early, so each task caches the first words it sees along with their ids.
CACHE_BYTES = 12 << 20

_UNKNOWN_SURFACE = " ⁇ "


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    verify: bool = False,
) -> DataFrame:
    """Add `ids`, `n_tokens` and, with `verify`, `round_trip` (whether decoding restores the text).

    `model_path` is read only on the driver. All rows are preserved, including duplicates, with the
    columns in `keep` (all by default); added columns replace any of the same name. Null or empty
    text yields no ids. Out-of-vocabulary characters are encoded as bytes, or as the unknown id if
    the model has no byte fallback. Text containing U+2581, the space marker, does not round-trip.
    """
    get_codec = _broadcast_codec(docs, model_path)

    def encode(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        round_trip = [pc.equal(get_codec().decode(ids), texts)] if verify else []
        return [ids, pc.list_value_length(ids), *round_trip]

    added_schema = "ids ARRAY<INT>, n_tokens BIGINT" + ", round_trip BOOLEAN" * verify
    return map_texts(
        docs, [sanitize_text_column(text_column)], encode, added_schema, keep
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", output_column: str = "text"
) -> DataFrame:
    """Decode each list of ids into `output_column`, replacing any column of that name.

    A null list decodes to null. Control ids are skipped, and unknown, null or out-of-range ids
    decode to the library's unknown marker. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(df, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends = np.cumsum(
                pc.list_value_length(batch).fill_null(0).to_numpy(), dtype=np.int64
            )
            block_starts = np.flatnonzero(np.diff(4 * ends // BLOCK_BYTES, prepend=-1))
            for start, end in pairwise([*block_starts, len(batch)]):
                yield get_codec().decode(batch[start:end])

    text = decode(F.col(quoted(ids_column))).alias(output_column)
    return df.select(*get_passthrough_columns(df, None, [output_column]), text)


class PieceCodec:
    """Encodes and decodes a block of texts at a time."""

    def __init__(self, model: PieceModel, cache_bytes: int = CACHE_BYTES):
        self._remembered_bytes = cache_bytes
        self._remembered = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self._serialized = model.serialized
        self._drops_space = model.drops_leading_space
        self._lattice = Lattice(model)
        self._unknown = model.unknown_id
        vocab = model.normal_pieces()
        byte_fallback = model.byte_values()
        self._byte_ids = np.array(
            sorted(byte_fallback, key=byte_fallback.get), np.int32
        )

        surfaces = [b""] * len(model.pieces)
        surfaces[self._unknown] = _UNKNOWN_SURFACE.encode()
        for id_, value in byte_fallback.items():
            surfaces[id_] = bytes([value])
        self._spanned = np.zeros(1 << 16, bool)
        for piece, id_ in vocab.items():
            surfaces[id_] = piece.replace(SPACE_MARK, " ").encode()
            for first, second in pairwise(piece.encode()):
                self._spanned[first << 8 | second] = True
        self._surfaces = pa.array(surfaces, pa.binary())
        self._surface_lengths = np.array([len(surface) for surface in surfaces])
        self._opens_with_space = np.array(
            [piece[0] == SPACE_MARK for piece in model.pieces]
        )

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            self._normalizer.normalize(texts.to_pylist()), pa.string()
        )
        offsets, data = get_string_buffers(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_spanned = self._spanned.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[1:-1] = is_utf8_start_byte(data[1:]) & ~is_spanned
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_string_array(word_offsets, data).dictionary_encode()
        ids_per_word = self._recall_or_encode(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        ids = ids_per_word.values.to_numpy()
        if len(self._byte_ids):
            return to_list_array(offsets, ids)
        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return to_list_array(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        joined = pc.binary_join(to_list_array(offsets, self._surfaces.take(ids)), b"")
        if self._drops_space and len(ids):
            # Strip the leading space added by encoding, which is in the first non-empty piece.
            byte_offsets = lengths_to_offsets(self._surface_lengths[ids])
            first_idx = (
                np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], "right") - 1
            )
            has_prefix = (first_idx < offsets[1:]) & self._opens_with_space[
                ids.take(first_idx, mode="clip")
            ]
            joined = pc.if_else(
                has_prefix, pc.binary_replace_slice(joined, 0, 1, b""), joined
            )
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [_repair_utf8(text) for text in joined.to_pylist()], pa.string()
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return the ids for each of the distinct `words`, segmenting only the cache misses."""
        cached_words, cached_ids = self._remembered
        positions = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        source_idx = np.full(len(words), -1)
        source_idx[positions[hits]] = np.arange(len(hits))
        new_words = words.filter(source_idx < 0)
        source_idx[source_idx < 0] = np.arange(len(hits), len(words))
        new_ids = self._encode_words(new_words)
        if (
            sum(
                array.nbytes for array in (cached_words, cached_ids, new_words, new_ids)
            )
            <= self._remembered_bytes
        ):
            self._remembered = tuple(
                map(
                    pa.concat_arrays, ([cached_words, new_words], [cached_ids, new_ids])
                )
            )
        return pa.concat_arrays([cached_ids.take(hits), new_ids]).take(source_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets, data = get_string_buffers(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        piece_ids = self._lattice.segment(code_points, pc.utf8_length(words).to_numpy())
        is_start_byte = is_utf8_start_byte(data)
        id_per_byte = piece_ids[np.cumsum(is_start_byte) - 1]
        ids = np.where(is_start_byte, id_per_byte, -1)
        if len(self._byte_ids):
            ids = np.where(id_per_byte == self._unknown, self._byte_ids[data], ids)
        return to_list_array(lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0])


def _repair_utf8(text: bytes) -> str:
    escaped = text.decode(errors="surrogateescape")
    return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))


def _broadcast_codec(df: DataFrame, model_path: str) -> Callable[[], PieceCodec]:
    return broadcast_value(df.sparkSession, _load_codec(Path(model_path).read_bytes()))


@lru_cache(maxsize=2)
def _load_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(serialized))
