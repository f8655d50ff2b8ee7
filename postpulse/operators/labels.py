"""Aggregate annotator votes into one gold label per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("negative", "neutral", "positive")


def gold_labels(post_labels: DataFrame) -> DataFrame:
    """Return each post's `id` and its `gold` label by plurality vote. Tied posts are dropped."""
    votes = post_labels.filter(F.col("label").isin(*LABELS)).select(
        "post_id", "annotator", "label"
    )
    vote_counts = (
        F.struct(
            F.count_if(F.col("label") == label).alias("votes"),
            F.lit(label).alias("label"),
        )
        for label in LABELS
    )
    ranked = (
        votes.distinct()
        .groupBy("post_id")
        .agg(F.sort_array(F.array(*vote_counts), False))
    )
    top = F.col("tallies")[0]
    runner_up = F.col("tallies")[1]
    without_ties = ranked.toDF("id", "tallies").filter(
        top["votes"] > runner_up["votes"]
    )
    return without_ties.select("id", top["label"].alias("gold"))
