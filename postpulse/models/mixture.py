"""A mixture-of-unigrams topic model, fitted by expectation-maximization (Nigam et al., 2000).

Each text is assigned a single topic, which suits short posts better than the per-document mixture
that LDA assumes. Words are hashed into a fixed number of features, so none are dropped and the
model size is bounded for any corpus. Each iteration sends the model to one task per core, and each
task returns a table of expected counts for Spark to sum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_FEATURES = 1 << 18
# EM converges when an iteration's improvement is at most this fraction of the total improvement.
TOLERANCE = 0.01

# Tempering the log-likelihood prevents premature convergence to the random initial topics.
_TEMPERATURE = 0.6
# Additive smoothing: each count gets this factor times (the word's mean count across topics + 1).
_SMOOTHING = 0.1
# Downweight words that appear in few texts, or in more than `_COMMON_SHARE` of all texts.
_TEXTS_FOR_HALF_WEIGHT = 2
_COMMON_SHARE = 0.1


def hash_words(words: Column) -> Column:
    """Hash an array of words to feature IDs."""
    return F.transform(words, lambda word: F.pmod(F.hash(word), NUM_FEATURES))


@dataclass(frozen=True)
class TopicMixture:
    """A topic mixture model over hashed word features.

    `counts[topic, n]` is the expected number of the topic's texts that contain `features[n]`.
    """

    features: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, num_topics: int, seed: int, tolerance: float = TOLERANCE
    ) -> TopicMixture:
        """Fit the model to materialized `texts`, whose `features` column comes from `hash_words`."""
        feature_counts = (
            texts.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
        )
        features, counts = map(
            np.asarray, feature_counts.toArrow().sort_by("feature").columns
        )
        capped_counts = np.minimum(counts, _COMMON_SHARE * texts.count())
        weights = capped_counts / (counts + _TEXTS_FOR_HALF_WEIGHT)
        initial_counts = (
            np.random.default_rng(seed).uniform(1, 2, (num_topics, len(counts)))
            * counts
            / num_topics
        )
        if not len(counts):
            return cls(features, weights, initial_counts)
        model = cls(features, _TEMPERATURE * weights / weights.max(), initial_counts)

        num_partitions = texts.sparkSession.sparkContext.defaultParallelism
        train_df = texts.select("features").coalesce(num_partitions)
        sums = F.sum("fit"), Summarizer.sum(array_to_vector(F.col("counts")))
        # The first value comes from the random initialization, so the convergence check ignores it.
        log_likelihoods: list[float] = []
        while len(log_likelihoods) < 4 or log_likelihoods[-1] - log_likelihoods[
            -2
        ] > tolerance * abs(log_likelihoods[-1] - log_likelihoods[1]):
            partial_counts = train_df.mapInArrow(
                model._tally, "topic INT, fit DOUBLE, counts ARRAY<DOUBLE>"
            )
            totals = sorted(partial_counts.groupBy("topic").agg(*sums).collect())
            log_likelihoods.append(totals[0][1])
            model = replace(
                model, counts=np.stack([vector.toArray() for _, _, vector in totals])
            )
        return model

    def topic_of(self, features: Column) -> Column:
        """Return the most likely topic for a feature array from the training data."""

        @F.arrow_udf("int")
        def predict_topic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            log_probs = self._evidence()
            for feature_lists in batches:
                yield pa.array(
                    self._weigh(feature_lists, log_probs)[2].argmax(axis=0), pa.int32()
                )

        return predict_topic(features)

    def _evidence(self) -> np.ndarray:
        smoothed = self.counts + _SMOOTHING * (self.counts.mean(axis=0) + 1)
        return self.weights * np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    def _weigh(
        self, feature_lists: pa.Array, log_probs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row and feature index of each occurrence, and each text's score per topic."""
        row_indices = pc.list_parent_indices(feature_lists).to_numpy()
        feature_indices = np.searchsorted(
            self.features, pc.list_flatten(feature_lists).to_numpy()
        )
        scores = [
            np.bincount(
                row_indices, topic_log_probs[feature_indices], len(feature_lists)
            )
            for topic_log_probs in log_probs
        ]
        return row_indices, feature_indices, np.stack(scores)

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(self.counts)
        log_probs = self._evidence()
        log_likelihood = 0.0
        for batch in batches:
            row_indices, feature_indices, scores = self._weigh(
                batch["features"], log_probs
            )
            log_normalizers = np.logaddexp.reduce(scores, axis=0)
            log_likelihood += log_normalizers.sum()
            for topic, responsibilities in enumerate(np.exp(scores - log_normalizers)):
                counts[topic] += np.bincount(
                    feature_indices, responsibilities[row_indices], counts.shape[1]
                )
        topics = pa.array(range(len(counts)), pa.int32())
        yield pa.record_batch(
            {
                "topic": topics,
                "fit": [log_likelihood] * len(counts),
                "counts": list(counts),
            }
        )
