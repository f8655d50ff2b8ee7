"""Score documents by their likelihood under a language model trained on the corpus.

Both models train on the rows where `learn` is true and score all rows. To score one corpus against
another, union them and flag the reference rows for training.

The result has one row per id. Rows with the same id, including null, are scored as one document
made up of several texts. Null text is treated as empty, so only its end marker is scored. A null
`learn` is treated as false. With no training data, every bit has probability 0.5. Empty input
returns no rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import context_tree
from postpulse.llm.arrays import (
    NON_SPACE,
    WordSpans,
    to_string_array,
    lengths_to_offsets,
)
from postpulse.llm.blocks import select_id_and_text
from postpulse.llm.term_sums import COMMON_TERMS, count_terms, sum_term_values
from postpulse.scratch import Scratch, materialize

CONTEXT_BYTES = 4
SMOOTHING = 0.1


def context_tree_scores(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    depth: int = CONTEXT_BYTES,
    common_terms: int = COMMON_TERMS,
) -> DataFrame:
    """Score ASCII-lowercased texts using context-tree weighting with `depth` bytes of context.

    Returns the id, `n_bytes` (including one for the end marker), `bits_per_byte` and
    `log10_probability`. The trees are fixed during scoring, so scores do not depend on row order.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(f"The depth must be one of {list(context_tree.DEPTHS)}.")
    rows = _flag_training_rows(docs, learn, id_column, text_column)
    extract_ngrams = partial(_extract_lowercase_ngrams, depth=depth)
    with Scratch() as scratch:
        counts = scratch.materialize(count_terms(rows, extract_ngrams, "BIGINT"))
        code_lengths = materialize(context_tree.compute_code_lengths(counts, depth))
    return sum_term_values(
        rows, extract_ngrams, code_lengths, ["bits"], common_terms
    ).select(
        F.col("id").alias(id_column),
        F.col("terms").alias("n_bytes"),
        (F.col("bits") / F.col("terms")).alias("bits_per_byte"),
        (-F.col("bits") * math.log10(2)).alias("log10_probability"),
    )


def unigram_scores(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    smoothing: float = SMOOTHING,
    common_terms: int = COMMON_TERMS,
) -> DataFrame:
    """Score texts using a unigram model with additive smoothing, as a context-tree baseline.

    The tokens are a text's ASCII-lowercased words plus one end marker. Returns the id, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens` and `log10_probability`.
    """
    rows = _flag_training_rows(docs, learn, id_column, text_column)
    counts = materialize(count_terms(rows, _tokenize, "STRING"))
    count = F.col("count")
    train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    probability = (count + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    values = {
        "known": (count > 0).cast("double"),
        "log10_probability": F.log10(probability),
    }
    sums = sum_term_values(
        rows, _tokenize, counts.withColumns(values), list(values), common_terms
    )
    return sums.select(
        F.col("id").alias(id_column),
        F.col("terms").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "log10_probability",
    )


def _flag_training_rows(
    docs: DataFrame, learn: Column, id_column: str, text_column: str
) -> DataFrame:
    return select_id_and_text(
        docs, id_column, text_column, learn.eqNullSafe(True).alias("learn")
    )


def _extract_lowercase_ngrams(
    texts: pa.Array, depth: int
) -> tuple[np.ndarray, pa.Array]:
    return context_tree.extract_ngrams(pc.ascii_lower(texts), depth)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split each text into words and append an empty-string end marker, which no word can equal."""
    words = WordSpans.of(pc.ascii_lower(texts), NON_SPACE)
    lengths = np.insert(words.lengths, words.offsets[1:], 0)
    return words.offsets + np.arange(len(texts) + 1), to_string_array(
        lengths_to_offsets(lengths), words.data
    )
