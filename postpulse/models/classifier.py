"""A sentiment classifier trained on human labels, for posts that the lexicon misclassifies."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_words
from postpulse.functions.times import start_of_day
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.labels import LABELS, gold_labels
from postpulse.operators.words import filter_stop_words
from postpulse.scratch import Scratch
from postpulse.sinks.folders import write_new_folder

# Words are hashed into this many features, which fixes the size of the model.
NUM_FEATURES = 2**16
# L2 regularization strength: the inverse variance of the Gaussian prior on each word's weight.
PRIOR_STRENGTH = 3.0

log = logging.getLogger(__name__)


def train_and_predict(
    posts: DataFrame,
    post_labels: DataFrame,
    stop_words: DataFrame,
    cutoff: date,
    output_path: str,
) -> DataFrame:
    """Train on posts received before `cutoff` and classify all later posts with the saved model.

    Writes `model/`, `predictions/` and `accuracy/`, and returns the predictions.
    """
    is_held_out = F.col("received_at") >= start_of_day(cutoff)
    gold = gold_labels(post_labels)

    def build_examples(condition: Column, join_type: str) -> DataFrame:
        texts = deduplicate_posts(posts, "text", only=condition).join(
            gold, "id", join_type
        )
        tokenized = texts.withColumn("words", clean_words(F.col("text"))).drop("text")
        return filter_stop_words(tokenized, "words", stop_words)

    train(build_examples(~is_held_out, "inner")).save(f"{output_path}/model")
    model = PipelineModel.load(f"{output_path}/model")
    held_out_df = build_examples(is_held_out, "left")
    classified_df = classify(model, held_out_df).select(
        "id", "gold", "predicted", "confidence"
    )
    predictions = write_new_folder(classified_df, f"{output_path}/predictions")
    log.info(
        "held-out posts: %s",
        write_new_folder(
            compute_accuracy(predictions), f"{output_path}/accuracy"
        ).first(),
    )
    return predictions


def train(examples: DataFrame) -> PipelineModel:
    """Fit multinomial logistic regression to `words` and `gold`.

    Returns a model with no stages if `examples` is empty.
    """
    label = F.array_position(F.lit(list(LABELS)), F.col("gold")) - 1
    with Scratch() as scratch:
        train_df = scratch.materialize(
            examples.select("words", label.cast("double").alias("label"))
        )
        num_examples = train_df.count()
        if not num_examples:
            return PipelineModel([])
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=PRIOR_STRENGTH / num_examples,
            standardization=False,
            maxIter=25,
        )
        return Pipeline(stages=[hashing_tf, regression]).fit(train_df)


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `predicted` and its probability, `confidence`. An untrained model predicts neutral."""
    if not model.stages:
        uniform_probability = F.lit(1 / len(LABELS))
        return df.withColumns(
            {"predicted": F.lit("neutral"), "confidence": uniform_probability}
        )
    return model.transform(df).select(
        *df.columns,
        F.get(F.lit(list(LABELS)), F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of predictions with a gold label and the accuracy on those rows."""
    is_correct = (F.col("predicted") == F.col("gold")).cast("int")
    return predictions.agg(
        F.count("gold").alias("labelled_posts"), F.avg(is_correct).alias("accuracy")
    )
