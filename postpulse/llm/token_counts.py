"""Per-document token counts, attributed to sections or fields.

Encoding sections separately would split tokens at section boundaries, so the counts would not sum
to what a model sees. Instead, each document is encoded once in full. Token character spans are
interval-joined with section spans, and a token that overlaps several sections is assigned by rule:

- `first` or `last`: to the first or last section it overlaps;
- `most`: to the section containing most of its characters, with ties going to the earlier one;
- `split`: to each section, in proportion to the character overlap.

A token that overlaps no section is counted as unattributed, so the counts always sum to the total.
Tokens outnumber documents a thousand to one, so the join runs within each task to avoid a shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from postpulse.llm.blocks import map_texts, broadcast_value, sanitize_text_column
from postpulse.operators.columns import quoted

ATTRIBUTION_RULES = ("first", "last", "most", "split")

# Pre-tokenization pattern used by common byte-level BPE vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Section delimiter patterns.
SENTENCE_END = r"[.!?]\s+|\n\s*"
PARAGRAPH_END = r"\n[ \t\r]*\n\s*"

_SPANS_TYPE = "ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT>>"
_COUNTS_SCHEMA = (
    "n_tokens BIGINT, n_crossing BIGINT, n_unattributed BIGINT, "
    "sections ARRAY<STRUCT<name: STRING, start: INT, end: INT, tokens: DOUBLE>>"
)


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Column | str = SENTENCE_END,
    rule: str = "most",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    word_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Add `n_tokens`, `n_crossing`, `n_unattributed` and the `sections` with their `tokens`.

    `ranks_path` is a tiktoken rank file, read only on the driver. `sections` is either a regex
    matching the end of a section or an array column of (`name`, `start`, `end`) in zero-based code
    points (end exclusive). Returned spans are sorted by start, clipped to the text, and trimmed
    where they overlap an earlier span. A null span or bound produces an empty span, and a null
    array produces no spans.

    All rows are preserved, including duplicates, with the columns in `keep` (all by default). An
    added column replaces any input column of the same name. Null text is treated as empty, and
    special token strings are encoded as ordinary text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}.")
    get_encoder = broadcast_value(
        docs.sparkSession, _Encoder(Path(ranks_path).read_bytes(), word_pattern)
    )
    end_pattern = sections if isinstance(sections, str) else None

    def count_block(texts: pa.Array, spans: pa.ListArray | None = None) -> list:
        strings = texts.to_pylist()
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        offsets, names, starts, ends = (
            _normalize_spans(spans, text_starts)
            if end_pattern is None
            else _split_sections(strings, end_pattern)
        )
        token_offsets, *token_spans = get_encoder().spans(strings)
        token_counts, sections_per_token = allocate_tokens(
            token_spans, starts, ends, rule
        )
        base = text_starts[offsets_to_row_indices(offsets)]
        fields = names, starts - base, ends - base, token_counts
        section_structs = pc.make_struct(
            *fields, field_names=["name", "start", "end", "tokens"]
        )
        n_crossing, n_unattributed = (
            np.diff(np.searchsorted(np.flatnonzero(mask), token_offsets))
            for mask in (sections_per_token > 1, sections_per_token == 0)
        )
        return [
            np.diff(token_offsets),
            n_crossing,
            n_unattributed,
            to_list_array(offsets, section_structs),
        ]

    inputs = [
        sanitize_text_column(text_column),
        *([sections.cast(_SPANS_TYPE)] if end_pattern is None else []),
    ]
    return map_texts(docs, inputs, count_block, _COUNTS_SCHEMA, keep)


def concat_fields_with_spans(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and each field's span. Null fields are treated as empty."""
    values = [
        F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")) for name in fields
    ]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values, strict=True):
        spans.append(F.struct(F.lit(name), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*spans).cast(_SPANS_TYPE)


def allocate_tokens(
    token_spans: Sequence[np.ndarray], starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps.

    Token and section spans are sorted and sections are disjoint, so each section's tokens form a
    contiguous range and the joined pairs are sorted by both token and section.
    """
    token_starts, token_ends = token_spans
    first_token = np.searchsorted(token_ends, starts, "right")
    counts = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_token, 0
    )
    token_idx = concat_ranges(first_token, counts)
    section_idx = np.repeat(np.arange(len(starts)), counts)
    sections_per_token = np.bincount(token_idx, minlength=len(token_starts))

    is_crossing = sections_per_token[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]
    exclusive_counts = counts - np.bincount(section_idx, minlength=len(starts))
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
    if rule == "split":
        shares = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "most": -overlap}[rule]
        shares = np.zeros(len(token_idx))
        shares[
            np.lexsort((sort_key, token_idx))[np.diff(token_idx, prepend=-1) > 0]
        ] = 1
    return (
        exclusive_counts + np.bincount(section_idx, shares, len(starts)),
        sections_per_token,
    )


class _Encoder:
    def __init__(self, rank_file: bytes, word_pattern: str):
        lines = map(bytes.split, rank_file.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._word_pattern = word_pattern
        # A token may start inside a multibyte character. Its span then includes that character.
        self._characters_begun = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._begins_inside = np.zeros(len(self._characters_begun), bool)
        for token, rank in self._ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[rank] = is_continuation.count(False)
            self._begins_inside[rank] = any(is_continuation[:1])

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token offsets and token character spans in the concatenated texts."""
        encoded = [self._encode(text) for text in texts]
        ids = np.concatenate(encoded)
        boundaries = lengths_to_offsets(self._characters_begun.take(ids))
        offsets = lengths_to_offsets([len(tokens) for tokens in encoded])
        return offsets, boundaries[:-1] - self._begins_inside.take(ids), boundaries[1:]

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._whole_texts.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces; `regex` does not.
            words = regex.finditer(self._word_pattern, text)
            encode = self._single_words.encode_to_numpy
            return np.concatenate(
                [encode(word[0], disallowed_special=()) for word in words]
            )

    @cached_property
    def _whole_texts(self) -> tiktoken.Encoding:
        return self._encoding(self._word_pattern)

    @cached_property
    def _single_words(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _split_sections(texts: list[str], end_pattern: str) -> tuple:
    """Return offsets, null names, starts and ends of sections covering the concatenated texts."""
    find_delimiters = re.compile(end_pattern).finditer
    boundaries = [0]
    counts = []
    for text in texts:
        base = boundaries[-1]
        ends = sorted(
            {*(match.end() for match in find_delimiters(text)), len(text)} - {0}
        )
        boundaries += [base + end for end in ends]
        counts.append(len(ends))
    boundaries = np.array(boundaries)
    return (
        lengths_to_offsets(counts),
        pa.nulls(len(boundaries) - 1, pa.string()),
        boundaries[:-1],
        boundaries[1:],
    )


def _normalize_spans(spans: pa.ListArray, text_starts: np.ndarray) -> tuple:
    """Return offsets, names, starts and ends of sorted, disjoint spans in the concatenated texts."""
    offsets = lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    row_indices, (names, starts, ends) = (
        offsets_to_row_indices(offsets),
        spans.flatten().flatten(),
    )
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    bounds = [pc.if_else(has_bounds, bound, 0).to_numpy() for bound in (starts, ends)]
    starts, ends = text_starts[row_indices] + np.clip(
        bounds, 0, np.diff(text_starts)[row_indices]
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return (
        offsets,
        names.take(order),
        np.maximum(starts[order], np.append(0, ends)[:-1]),
        ends,
    )
