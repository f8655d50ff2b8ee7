"""Post vocabulary analysis and lexicon evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import labels, vocabulary
from postpulse.graph.polarity import propagate_polarity
from postpulse.jobs.curation import write_polarity_proposals
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sources.tables import read_table


def top_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positive and negative words per day."""
    posts = read_table(spark, data_dir, "posts")
    return vocabulary.get_top_words(posts, inputs.dictionary(spark, data_dir))


def sentiment_word_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each day-over-day change in mean score."""
    posts = read_table(spark, data_dir, "posts")
    return vocabulary.compute_word_shifts(posts, inputs.dictionary(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon coverage per post language."""
    posts = read_table(spark, data_dir, "posts")
    return vocabulary.compute_lexicon_coverage(
        posts, inputs.dictionary(spark, data_dir, affect=True)
    )


def missing_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 words missing from both lexicons, ranked by distinct authors."""
    posts = read_table(spark, data_dir, "posts")
    return vocabulary.find_oov_words(
        posts, inputs.dictionary(spark, data_dir, affect=True)
    )


def expand_polarity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose polarities for out-of-vocabulary words based on the posts that contain them."""
    return write_polarity_proposals(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir),
        new_scratch_path(spark, "proposals"),
    )


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against gold labels."""
    return labels.compute_lexicon_confusion_matrix(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir),
        read_table(spark, data_dir, "post_labels"),
    )


def reader_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement for each annotator."""
    return labels.compute_annotator_agreement(
        read_table(spark, data_dir, "post_labels")
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur far more often than expected by chance."""
    posts = read_table(spark, data_dir, "posts")
    return vocabulary.find_collocations(
        posts, read_table(spark, data_dir, "stop_words")
    )


def propagate_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from lexicon seed words to the rest of the vocabulary."""
    posts = read_table(spark, data_dir, "posts")
    return propagate_polarity(posts, inputs.dictionary(spark, data_dir))
