"""Topic modeling of posts and daily metrics per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.times import utc_date
from postpulse.models.mixture import TopicMixture, hash_words
from postpulse.operators.deliveries import deduplicate_dated_posts
from postpulse.operators.ordering import top_per_group
from postpulse.operators.words import explode_rated_words
from postpulse.scratch import Scratch, materialize

_TOP_WORDS_PER_TOPIC = 10


def daily_topics(
    posts: DataFrame, dictionary: DataFrame, topics: int = 20, seed: int = 1
) -> DataFrame:
    """Return the top words, post count, share of daily posts and sentiment per topic and date.

    Every dated post with at least one word is assigned a topic, using all of its words as features.
    """
    with Scratch() as scratch:
        documents = scratch.materialize(
            explode_rated_words(deduplicate_dated_posts(posts, "text"), dictionary)
            .groupBy("id", utc_date("posted_at").alias("dt"))
            .agg(
                F.sum("polarity").alias("score"),
                F.collect_set("palavra").alias("words"),
            )
            .withColumn("features", hash_words(F.col("words")))
        )
        topic = TopicMixture.fit(documents, topics, seed).topic_of(F.col("features"))
        assigned = materialize(
            documents.select(topic.alias("topic"), "dt", "score", "words")
        )
    daily = assigned.groupBy("topic", "dt").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("score") > 0).alias("positive_posts"),
        F.count_if(F.col("score") < 0).alias("negative_posts"),
        F.avg("score").alias("mean_score"),
    )
    share_of_day = F.col("posts") / F.sum("posts").over(Window.partitionBy("dt"))
    return daily.withColumn("share_of_day", share_of_day).join(
        _top_topic_words(assigned), "topic"
    )


def _top_topic_words(posts: DataFrame) -> DataFrame:
    """Return each topic's most distinctive words: frequent in the topic and rarer overall."""
    totals = posts.groupBy("topic").agg(F.sum(F.size("words")).alias("size"))
    freqs = (
        posts.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    p_topic = F.col("count") / F.col("size")
    p_corpus = (
        F.sum("count").over(Window.partitionBy("word"))
        / totals.agg(F.sum("size")).scalar()
    )
    # Safe to broadcast: there is only one row per topic.
    with_totals = freqs.join(F.broadcast(totals), "topic")
    scored = with_totals.withColumn("gain", p_topic * F.ln(p_topic / p_corpus))
    top_words = top_per_group(
        scored, ["topic"], [F.desc("gain"), "word"], _TOP_WORDS_PER_TOPIC
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, " ").alias("typical_words")
    )
