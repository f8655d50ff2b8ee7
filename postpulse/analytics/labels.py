"""Lexicon evaluation against gold labels, and inter-annotator agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import sentiment_label
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.labels import LABELS, gold_labels
from postpulse.operators.words import score_texts
from postpulse.scratch import materialize


def compute_lexicon_confusion_matrix(
    posts: DataFrame, dictionary: DataFrame, post_labels: DataFrame
) -> DataFrame:
    """Compute the 3x3 confusion matrix of gold labels against the sign of the lexicon score."""
    labelled_posts = deduplicate_posts(posts, "text").join(
        gold_labels(post_labels), "id"
    )
    predictions = score_texts(labelled_posts, dictionary).withColumn(
        "predicted", sentiment_label(F.col("score"))
    )
    cells = (
        F.struct(
            F.lit(gold).alias("gold"),
            F.lit(predicted).alias("predicted"),
            F.count_if(
                (F.col("gold") == gold) & (F.col("predicted") == predicted)
            ).alias("posts"),
        )
        for gold in LABELS
        for predicted in LABELS
    )
    matrix = predictions.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix.withColumns(
        {
            f"share_of_{axis}": F.try_divide(
                "posts", F.sum("posts").over(Window.partitionBy(axis))
            )
            for axis in ("gold", "predicted")
        }
    )


def compute_annotator_agreement(post_labels: DataFrame) -> DataFrame:
    """Compute each annotator's agreement rate and Cohen's kappa against others on the same posts.

    Conflicting labels from one annotator for the same post are discarded. Each annotation is
    compared with its post's label counts, which avoids generating every pair of annotators for
    heavily annotated posts.
    """
    label = F.col("label")
    annotations = materialize(
        post_labels.filter(label.isin(*LABELS))
        .groupBy("post_id", "annotator")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(label.isNotNull())
    )
    count_exprs = (F.count_if(label == name).alias(name) for name in LABELS)
    label_counts = materialize(annotations.groupBy("post_id").agg(*count_exprs))

    own_votes = [(label == name).cast("int") for name in LABELS]
    other_votes = [
        F.col(name) - own for name, own in zip(LABELS, own_votes, strict=True)
    ]
    comparisons = F.sum(sum(other_votes))

    def compute_rate(count: Column) -> Column:
        return F.try_divide(F.sum(count), comparisons)

    votes_by_label = list(zip(own_votes, other_votes, strict=True))
    observed_agreement = compute_rate(
        sum(own * others for own, others in votes_by_label)
    )
    expected_agreement = sum(
        compute_rate(own * sum(other_votes)) * compute_rate(others)
        for own, others in votes_by_label
    )
    return (
        annotations.join(label_counts, "post_id")
        .groupBy("annotator")
        .agg(
            F.count("*").alias("posts"),
            comparisons.alias("comparisons"),
            observed_agreement.alias("agreement"),
            F.try_divide(
                observed_agreement - expected_agreement, 1 - expected_agreement
            ).alias("kappa"),
        )
    )
