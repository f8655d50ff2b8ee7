"""Propagate polarity from lexicon words to the rest of the vocabulary via co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.words import explode_rated_words
from postpulse.scratch import Scratch, cached, materialize

MAX_BROADCAST_WORDS = 1_000_000

_SIGNS = {"positive_mass": 1, "negative_mass": -1}


def propagate_polarity(
    posts: DataFrame,
    dictionary: DataFrame,
    iterations: int = 10,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute the positive and negative mass of each word missing from the polarity lexicon.

    Each iteration assigns every post the mean mass of its words, then every out-of-vocabulary (OOV)
    word the mean mass of its posts. Lexicon words keep their original polarity.

    Word occurrences stay partitioned by post throughout. The masses of frequent words, which
    account for nearly all rows, are broadcast, so only occurrences of rare words are shuffled.
    """
    with cached(
        _extract_oov_occurrences(posts, dictionary)
    ) as oov_df, Scratch() as scratch:
        masses = scratch.materialize(
            _compute_word_means(oov_df, dict.fromkeys(_SIGNS, F.lit(0)))
        )
        vocab_size, num_rows = masses.agg(F.count("*"), F.sum("posts")).first()
        # Bounds the broadcast size: fewer than n words can each exceed 1/n of all occurrences.
        rare_threshold = (
            num_rows // max_broadcast_words if vocab_size > max_broadcast_words else 0
        )
        for _ in range(iterations - 1):
            masses = scratch.supersede(
                masses, _update_masses(oov_df, masses, rare_threshold)
            )
        return materialize(masses)


def _extract_oov_occurrences(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per post and OOV word, with the post's word count and lexicon masses."""
    post_window = Window.partitionBy("id")
    word_rows = explode_rated_words(
        deduplicate_posts(posts, "text"), dictionary, distinct=True
    )
    lexicon_masses = (
        F.count_if(F.col("polarity") == sign).over(post_window).alias(f"listed_{mass}")
        for mass, sign in _SIGNS.items()
    )
    word_count = F.count("*").over(post_window).alias("words")
    with_totals = word_rows.select(
        "id", "palavra", "polarity_entries", word_count, *lexicon_masses
    )
    return with_totals.filter(F.col("polarity_entries") == 0).drop("polarity_entries")


def _update_masses(
    oov_df: DataFrame, masses: DataFrame, rare_threshold: int
) -> DataFrame:
    is_rare = F.col("posts") <= rare_threshold
    joined = oov_df.join(F.broadcast(masses.filter(~is_rare)), "palavra", "left")
    totals = {
        mass: F.zeroifnull(F.sum(mass).over(Window.partitionBy("id")))
        for mass in _SIGNS
    }
    if rare_threshold:
        # Anti-join against the broadcast words to exclude their rows from the next shuffle.
        rare_oov_df = oov_df.join(
            F.broadcast(masses.filter(~is_rare)), "palavra", "left_anti"
        )
        rare_totals = (
            rare_oov_df.join(masses.filter(is_rare), "palavra")
            .groupBy("id")
            .agg(*(F.sum(mass).alias(f"rare_{mass}") for mass in _SIGNS))
        )
        joined = joined.join(rare_totals, "id", "left")
        totals = {
            mass: total + F.zeroifnull(f"rare_{mass}") for mass, total in totals.items()
        }
    return _compute_word_means(joined, totals)


def _compute_word_means(oov_df: DataFrame, oov_totals: dict[str, Column]) -> DataFrame:
    """Average the mean masses of each word's posts, given the total OOV mass of each post."""
    post_means = {
        mass: (F.col(f"listed_{mass}") + total) / F.col("words")
        for mass, total in oov_totals.items()
    }
    return (
        oov_df.withColumns(post_means)
        .groupBy("palavra")
        .agg(F.count("*").alias("posts"), *(F.avg(mass).alias(mass) for mass in _SIGNS))
    )
