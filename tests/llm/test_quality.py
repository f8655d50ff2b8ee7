"""Test the quality classifier. The low-quality texts are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postpulse.llm import queries
from postpulse.llm.attention import AttentionNetwork
from postpulse.llm.passages import NUM_FEATURES, extract_passage_features
from postpulse.llm.quality import fit_quality_model, score_quality
from tests.comparison import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in AttentionNetwork.untrained(3, rng))
    network = AttentionNetwork(*(rng.normal(0, 0.4, shape) for shape in shapes))
    offsets = np.array([0, 1, 4, 9])
    instances = rng.normal(size=(9, 3))
    labels = [1, 0, 1]

    def compute_loss():
        scores = network.apply(offsets, instances).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(
        network, network.gradient(offsets, instances, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        initial_loss = compute_loss()
        weights += delta
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )
        weights -= delta


def test_attention_learns_key_instances_from_bag_labels():
    rng = np.random.default_rng(1)
    instances = rng.normal(0, 0.3, (8_000, 5))
    offsets = np.arange(0, 8_001, 20)
    labels = np.arange(400) % 2
    key_indices = offsets[:-1:2] + rng.integers(20, size=200)
    instances[key_indices, 0] += 2
    network = AttentionNetwork.fit(offsets[:301], instances[:6_000], labels[:300])
    result = network.apply(offsets, instances)
    assert ((result.scores[300:] > 0.5) == labels[300:]).mean() > 0.95
    assert np.median(result.attention[key_indices[150:]]) > 0.5


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(["a a", "", "a b " * 100, "a", generate_text(Random(1), 129)])
    offsets, batch_features = extract_passage_features(texts)
    per_text_features = [
        extract_passage_features(texts[n : n + 1])[1] for n in range(len(texts))
    ]
    assert (
        np.diff(offsets).tolist() == [1, 1, 4, 1, 3]
        and batch_features.shape[1] == NUM_FEATURES
    )
    assert np.array_equal(batch_features, np.concatenate(per_text_features))


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionNetwork, "fit", lambda offsets, _, labels: (offsets, labels)
    )
    docs_df = make_docs_df(
        spark, [*((n % 20, "a " * 128) for n in range(25)), (None, "a")]
    )
    edge_case_labels_df = make_docs_df(
        spark, [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)], LABELS_SCHEMA
    )
    assert fit_quality_model(docs_df, edge_case_labels_df)[1].tolist() == [0.5]
    valid_labels_df = make_docs_df(spark, [(n, 1) for n in range(20)], LABELS_SCHEMA)
    assert len(fit_quality_model(docs_df, valid_labels_df, sample_documents=5)[1]) == 5
    assert fit_quality_model(docs_df, valid_labels_df, sample_passages=7)[
        0
    ].tolist() == [0, 2, 4, 6]


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = make_docs_df(spark, [])
    model = fit_quality_model(empty_df, make_docs_df(spark, [], LABELS_SCHEMA))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (9, "long " * 320_000),
    ]
    scored_df = score_quality(make_docs_df(spark, rows), model)
    assert collect_rows(scored_df, "score", "n_passages") == [(0.5, 1)] * 10 + [
        (0.5, 5_000)
    ]
    assert (
        set(CONFLICTING_COLUMNS) < set(scored_df.columns)
        and scored_df.columns.count("score") == 1
    )
    assert collect_rows(score_quality(empty_df, model)) == []


def test_quality_scores_query_predicts_held_out_labels(spark, large_data):
    labels = pq.read_table(f"{large_data}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    rows = collect_rows(queries.quality_scores(spark, large_data))
    assert len(rows) == pq.read_metadata(f"{large_data}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted, *_ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        assert (
            np.mean(
                [r[3] == label for r in rows if r[1] and true_labels.get(r[0]) == label]
            )
            > 0.95
        )
