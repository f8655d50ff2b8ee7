"""Detect license notices with an exact set-containment join between text blocks and templates.

Words are ASCII-lowercased alphanumeric runs, and tokens are word bigrams. Each text is split into
blocks with 50% overlap. The stride is at least twice the length of the longest template, so a
notice always fits within one block regardless of wrapping. A block matches a template if it
contains at least a given fraction of the template's distinct tokens.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). Tokens are ordered by their block frequency
across the corpus, rarest first. Given a minimum overlap of `needed` tokens, the filters are:

- length: the block must contain at least `needed` tokens from the template vocabulary;
- prefix: the first `size - needed + 1` tokens of the block and of the template must intersect;
- position: the overlap so far, plus the tokens remaining on the shorter side, must reach `needed`.

The filters have no false negatives, and candidates are verified by their exact overlap. Texts are
read once and never shuffled: blocks carry only the ids of their template tokens.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import array_literal
from postpulse.llm.arrays import (
    ALPHANUMERIC,
    WordSpans,
    to_list_array,
    offsets_to_row_indices,
)
from postpulse.llm.blocks import select_id_and_text, map_texts, broadcast_value
from postpulse.llm.license_templates import PHRASES, TEMPLATES
from postpulse.scratch import materialize

CONTAINMENT_THRESHOLD = 0.8

_SCAN_SCHEMA = (
    "n_words BIGINT, mentions ARRAY<STRUCT<start_word: BIGINT, label: STRING>>, "
    "blocks ARRAY<STRUCT<start_word: BIGINT, tokens: ARRAY<INT>>>"
)


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Match each text against (label, text) `templates` and literal `phrases`.

    Returns one row per input row with the id, `n_words`, `mentions` (the `start_word` and `label`
    of each phrase occurrence) and `matches` (the `start_word`, template `label` and `containment`
    of each matching block). Both arrays are sorted, and are empty for null or empty text. Ids are
    passed through unchanged, so they may be null or duplicated. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vocabulary = _Vocabulary.of([text for _, text in templates], phrases)
    get_vocabulary = broadcast_value(docs.sparkSession, vocabulary)
    rows = select_id_and_text(docs, id_column, text_column)
    scanned = map_texts(
        rows,
        [F.col("text")],
        lambda texts: get_vocabulary().read(texts),
        _SCAN_SCHEMA,
        ["id"],
    )
    scan_results = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id())
    )

    blocks = scan_results.select("row", F.inline("blocks"))
    pairs = containment_join(blocks, vocabulary.templates, threshold)
    label = array_literal([label for label, _ in templates], "ARRAY<STRING>")[
        F.col("template")
    ]
    match = F.struct("start_word", label.alias("label"), "containment")
    matches = materialize(
        pairs.groupBy("row").agg(F.sort_array(F.collect_set(match)).alias("found"))
    )
    return scan_results.join(matches, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "mentions",
        F.coalesce("found", F.array()).alias("matches"),
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[Sequence[int]], threshold: float
) -> DataFrame:
    """Join each block to every template whose containment in the block is at least `threshold`.

    `blocks` must be materialized. Its `tokens` column holds distinct, zero-based token ids that
    each occur in some template, and its other columns identify the block. The data collected and
    broadcast here is bounded by the size of the templates.
    """
    occurrences = blocks.select(F.explode("tokens").alias("token"))
    frequency = dict(occurrences.groupBy("token").count().collect())
    tokens = range(1 + max(map(max, templates)))
    rank = np.argsort(
        sorted(tokens, key=lambda token: (frequency.get(token, 0), token))
    )
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(template)) for template in templates
    ]
    template_ranks = [sorted(rank[list(template)].tolist()) for template in templates]
    prefixes = [
        {
            "token": token,
            "template": i,
            "needed": min_overlap,
            "its_rest": len(ranks) - pos - 1,
        }
        for i, (ranks, min_overlap) in enumerate(
            zip(template_ranks, min_overlaps, strict=True)
        )
        for pos, token in enumerate(ranks[: len(ranks) - min_overlap + 1])
    ]
    prefix_index = blocks.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))

    size = F.size("tokens")
    min_overlap = F.col("needed")
    rank_lookup = _int_array_literal(rank.tolist())
    probes = (
        blocks.filter(size >= min(min_overlaps))
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, size - min(min_overlaps) + 1)).alias(
                "at", "token"
            ),
        )
    )
    max_remaining_overlap = F.least(size - F.col("at") - 1, F.col("its_rest"))
    candidates = (
        probes.join(F.broadcast(prefix_index), "token")
        .filter(F.col("at") <= size - min_overlap)
        .groupBy(
            *blocks.columns, F.col("template").cast("int").alias("template"), "needed"
        )
        .agg((F.count("*") + F.min(max_remaining_overlap)).alias("at_most"))
        .filter(F.col("at_most") >= min_overlap)
    )
    template_tokens = array_literal(template_ranks, "ARRAY<ARRAY<INT>>")[
        F.col("template")
    ]
    overlap = F.size(F.array_intersect("tokens", template_tokens))
    verified = candidates.filter(overlap >= min_overlap)
    containment = overlap / F.size(template_tokens)
    return verified.withColumn("containment", containment).drop(
        "tokens", "needed", "at_most"
    )


def _int_array_literal(values: list[int]) -> Column:
    return array_literal(values, "ARRAY<INT>")


class _Vocabulary(NamedTuple):
    """Words and tokens from the templates and phrases. Out-of-vocabulary words never match."""

    words: pa.Array
    tokens: np.ndarray
    templates: list[list[int]]
    phrases: list[tuple[np.ndarray, str]]
    stride: int

    @classmethod
    def of(cls, templates: Sequence[str], phrases: Mapping[str, str]) -> _Vocabulary:
        spans = _tokenize(pa.array([*templates, *phrases], pa.string()))
        encoded = spans.strings().dictionary_encode()
        sequences = np.split(
            encoded.indices.to_numpy().astype(np.int64), spans.offsets[1:-1]
        )
        template_words = sequences[: len(templates)]
        phrase_words = sequences[len(templates) :]
        if min(map(len, template_words), default=0) < 2 or not all(
            map(len, phrase_words)
        ):
            raise ValueError(
                "Give templates of two or more words, and phrases of one or more."
            )
        template_bigrams = [
            np.unique(words[:-1] << 32 | words[1:]) for words in template_words
        ]
        tokens = np.unique(np.concatenate(template_bigrams))
        token_ids = [
            np.searchsorted(tokens, bigrams).tolist() for bigrams in template_bigrams
        ]
        labeled_phrases = list(zip(phrase_words, phrases.values(), strict=True))
        return cls(
            encoded.dictionary,
            tokens,
            token_ids,
            labeled_phrases,
            2 * max(map(len, template_words)),
        )

    def read(self, texts: pa.Array) -> list:
        """Return the word count, phrase mentions and blocks for each text."""
        spans = _tokenize(texts)
        word_ids = (
            pc.index_in(spans.strings(), self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        # An out-of-vocabulary sentinel stops bigrams and phrases from crossing text boundaries.
        word_ids = np.insert(word_ids, spans.offsets[1:], -1)
        offsets = spans.offsets + np.arange(len(spans.offsets))
        mentions = self._mentions(word_ids, offsets)
        blocks = self._blocks(word_ids, offsets)
        return [np.diff(spans.offsets), mentions, blocks]

    def _mentions(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        matches = []
        for words, label in self.phrases:
            positions = np.flatnonzero(word_ids == words[0])
            for step, word in enumerate(words[1:], 1):
                positions = positions[word_ids[positions + step] == word]
            matches += [(pos, label) for pos in positions.tolist()]
        matches.sort()
        positions = np.array([pos for pos, _ in matches], np.int64)
        mention_offsets = np.searchsorted(positions, offsets)
        starts = positions - offsets[offsets_to_row_indices(mention_offsets)]
        labels = pa.array([label for _, label in matches], pa.string())
        mentions = pc.make_struct(starts, labels, field_names=["start_word", "label"])
        return to_list_array(mention_offsets, mentions)

    def _blocks(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the blocks containing any template token. Block k covers strides k and k + 1."""
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = word_ids[positions] << 32 | word_ids[positions + 1]
        tokens = np.searchsorted(self.tokens[:-1], bigrams)
        positions, tokens = (
            arr[self.tokens[tokens] == bigrams] for arr in (positions, tokens)
        )
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        block_starts = positions - (positions - text_starts) % self.stride
        prev_starts = np.maximum(block_starts - self.stride, text_starts)
        entries = np.unique(
            np.concatenate([block_starts << 32 | tokens, prev_starts << 32 | tokens])
        )
        starts, token_offsets = np.unique(entries >> 32, return_index=True)
        block_offsets = np.searchsorted(starts, offsets)
        token_lists = to_list_array(
            np.append(token_offsets, len(entries)), entries & 0xFFFFFFFF
        )
        starts -= offsets[offsets_to_row_indices(block_offsets)]
        blocks = pc.make_struct(
            starts, token_lists, field_names=["start_word", "tokens"]
        )
        return to_list_array(block_offsets, blocks)


def _tokenize(texts: pa.Array) -> WordSpans:
    return WordSpans.of(pc.ascii_lower(texts), ALPHANUMERIC)
