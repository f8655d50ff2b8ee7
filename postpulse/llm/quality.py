"""A quality classifier that learns to weight passages from document-level labels.

Each document is a bag of passages (`passages`), scored by a gated-attention network (`attention`).
The network is trained on a bounded sample of the labelled documents. Scoring processes every
passage of every document within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    to_string_array,
    get_string_buffers,
    offsets_to_row_indices,
)
from postpulse.llm.attention import AttentionNetwork
from postpulse.llm.blocks import select_id_and_text, map_texts, sanitize_text_column
from postpulse.llm.passages import NUM_FEATURES, extract_passage_features
from postpulse.operators.columns import quoted
from postpulse.scratch import Scratch

SAMPLE_DOCUMENTS = 8_000
SAMPLE_PASSAGES = 100_000

_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float16).itemsize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> AttentionNetwork:
    """Train the classifier on `labels`, which has the document id and a label of 1 (good) or 0.

    Sampling is deterministic, based on a hash of the id. The sample contains whole documents, up
    to `sample_documents` documents and `sample_passages` passages (44 MB by default).
    Null or invalid labels, null ids and labels without a matching document are ignored. Conflicting
    labels are averaged, and duplicate documents count once. If there are no usable labels, the
    model scores every document 0.5.
    """
    doc_texts = select_id_and_text(docs, id_column, text_column)
    label = F.col(quoted(label_column)).try_cast("double")
    sampled_labels = (
        labels.select(F.col(quoted(id_column)).alias("id"), label.alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(doc_texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_documents)
    )
    sample = doc_texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "draw", F.xxhash64("id", "text")
    )
    added_schema = "size BIGINT, passages BINARY"
    features = map_texts(
        sample, [F.col("text")], _pack_features, added_schema, ["draw", "label"]
    )
    with Scratch() as scratch:
        bags = scratch.materialize(
            features.filter(F.col("size") <= sample_passages)
        ).distinct()
        sizes = (
            bags.select("draw", "size")
            .orderBy("draw")
            .limit(sample_documents)
            .toArrow()
        )
        num_bags = np.searchsorted(np.cumsum(sizes["size"]), sample_passages, "right")
        within_budget = (
            F.col("draw") <= sizes["draw"][num_bags - 1].as_py()
            if num_bags
            else "false"
        )
        table = bags.filter(within_budget).toArrow().sort_by("draw")
    offsets, data = get_string_buffers(table["passages"].combine_chunks())
    instances = data.view(np.float16).reshape(-1, NUM_FEATURES)
    return AttentionNetwork.fit(
        offsets // _PASSAGE_BYTES, instances, table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: AttentionNetwork,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `score` (0 to 1), `n_passages`, and the `top_passage` with its `top_attention`.

    Scores depend only on the text. All rows are preserved, including duplicates, with the columns
    in `keep` (all by default); added columns replace any of the same name. Null or blank text is
    treated as one blank passage. `top_passage` is zero-based, and ties go to the first passage.
    """

    def score_batch(texts: pa.Array) -> list:
        offsets, instances = extract_passage_features(texts)
        result = model.apply(offsets, instances)
        starts = offsets[:-1]
        # Round off floating-point noise, which depends on a row's position in the matrix product.
        attention = result.attention.round(10)
        top_idx = np.lexsort((-attention, offsets_to_row_indices(offsets)))[starts]
        return [
            result.scores.round(10),
            np.diff(offsets),
            top_idx - starts,
            attention[top_idx],
        ]

    added_schema = "score DOUBLE, n_passages INT, top_passage INT, top_attention DOUBLE"
    return map_texts(
        docs, [sanitize_text_column(text_column)], score_batch, added_schema, keep
    )


def drop_low_quality(
    docs: DataFrame,
    model: AttentionNetwork,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, with the input columns unchanged."""
    packed = docs.select(sanitize_text_column(text_column), F.struct("*").alias("row"))
    scored = score_quality(packed, model, keep=["row"])
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _pack_features(texts: pa.Array) -> list:
    offsets, instances = extract_passage_features(texts)
    packed = to_string_array(
        offsets * _PASSAGE_BYTES, instances.astype(np.float16), binary=True
    )
    return [np.diff(offsets), packed]
