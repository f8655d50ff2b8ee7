"""Individual collector and publisher steps, each run over a full table.

Use these to inspect each step's output when a job drops a post or gives it an unexpected score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import avro, text, times
from postpulse.functions.posts import posted_at
from postpulse.functions.terms import matches_any
from postpulse.operators import records
from postpulse.operators.matching import Subscription, author_language_is
from postpulse.operators.messages import deliveries, parse_messages, extract_statuses
from postpulse.operators.ordering import number_rows
from postpulse.operators.words import (
    AFFECT_SCORES,
    POLARITY_SCORES,
    annotate_words,
    explode_words,
    join_lexicon,
    filter_stop_words,
)
from postpulse.plans import inputs
from postpulse.plans.collection import PUBLISH_SUBSCRIPTION, RELAY_SUBSCRIPTION
from postpulse.schemas import FLAT_RECORD
from postpulse.scratch import materialize, new_scratch_path
from postpulse.sources.lookups import read_term_list
from postpulse.sources.tables import read_table
from postpulse.streaming.archive import StreamAppender
from postpulse.streaming.collector import PREVIEW_ROWS


def streamed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw message stream without parsing it."""
    return _run_streaming_step(spark, data_dir, lambda df: df)


def streamed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts from the message stream as typed rows and return their main fields."""
    posts = _run_streaming_step(spark, data_dir, deliveries)
    return posts.select(
        "message_id", "id", "created_at", "lang", "text", "user.screen_name"
    )


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that match any term in the tracked-term file."""
    terms = read_term_list(spark, inputs.write_term_file(spark, data_dir))
    return _filter_deliveries(spark, data_dir, matches_any("text", terms))


def followed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries authored by the accounts that the Avro publisher follows."""
    return _filter_deliveries(
        spark, data_dir, Subscription(follow=PUBLISH_SUBSCRIPTION.follow).takes()
    )


def posts_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose post language is Portuguese."""
    return _filter_deliveries(
        spark, data_dir, Subscription(languages=RELAY_SUBSCRIPTION.languages).takes()
    )


def subscribed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Portuguese deliveries that match a tracked term or come from a followed account."""
    subscription = Subscription(
        PUBLISH_SUBSCRIPTION.track,
        PUBLISH_SUBSCRIPTION.follow,
        RELAY_SUBSCRIPTION.languages,
    )
    return _filter_deliveries(spark, data_dir, subscription.takes())


def posts_by_author_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose author's profile language is Portuguese."""
    return _filter_deliveries(spark, data_dir, author_language_is())


def compact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivery to the collector's six-column schema."""
    return records.to_compact_posts(_posts(spark, data_dir))


def points_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's latitude and longitude, defaulting to 0.0 when missing."""
    compact_posts = records.to_compact_posts(read_table(spark, data_dir, "posts"))
    return compact_posts.select("id", "latitude", "longitude")


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery into one row per word, excluding stop words."""
    words = text.clean_words(F.col("text"))
    stop_words = read_table(spark, data_dir, "stop_words")
    return explode_words(_posts(spark, data_dir), words, stop_words).select(
        "id", "palavra"
    )


def words_with_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join word occurrences to the polarity lexicon."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    return join_lexicon(word_occurrences(spark, data_dir), lexicon, POLARITY_SCORES)


def words_with_affect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join word occurrences to the affect lexicon."""
    lexicon = read_table(spark, data_dir, "affect_lexicon")
    return join_lexicon(word_occurrences(spark, data_dir), lexicon, AFFECT_SCORES)


def word_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 100 annotated words in a deterministic order."""
    compact_posts = compact_records(spark, data_dir).select("id", "descricao")
    words = annotate_words(
        compact_posts, "descricao", inputs.load_lookups(spark, data_dir)
    ).drop("descricao")
    return words.orderBy(words.columns).limit(PREVIEW_ROWS)


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery into one row per hashtag entity, keeping the post text."""
    return records.explode_hashtags(read_table(spark, data_dir, "posts"), "id", "text")


def numbered_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the raw stream's hashtag entities consecutively from 0 in arrival order."""
    raw_messages = read_table(spark, data_dir, "raw_messages", spread=True)
    posts = extract_statuses(parse_messages(raw_messages, ["entities.hashtags"]))
    hashtags = materialize(records.explode_hashtags(posts, "message_id", "received_at"))
    return number_rows(hashtags, ["received_at", "message_id", "pos"], "number")


def bodies_without_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the HTML entity replacement step of text cleaning to article bodies."""
    return _transform_bodies(spark, data_dir, text.replace_entities)


def bodies_without_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip only control and format characters from article bodies."""
    return _transform_bodies(spark, data_dir, text.strip_controls)


def bodies_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip only HTML links, including their anchor text, from article bodies."""
    return _transform_bodies(spark, data_dir, text.strip_anchors)


def bodies_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip only HTML tags from article bodies."""
    return _transform_bodies(spark, data_dir, text.strip_tags)


def bodies_in_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only ASCII folding and lowercasing to article bodies."""
    return _transform_bodies(spark, data_dir, text.fold_ascii)


def raw_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each delivery's raw text without cleaning it."""
    words = F.array_join(text.words(F.col("text")), " ")
    return _posts(spark, data_dir).select("id", words.alias("words"))


def titles_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article title and remove stop words, preserving word order."""
    titles = read_table(spark, data_dir, "clippings").select(
        "clipping_id", text.words(F.col("title")).alias("words")
    )
    filtered_titles = filter_stop_words(
        titles, "words", read_table(spark, data_dir, "stop_words")
    )
    return filtered_titles.withColumn("words", F.array_join("words", " "))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post and account creation times into timestamps."""
    account_created = times.parse_wire_time("user.created_at").alias("account_created")
    posts = read_table(spark, data_dir, "posts")
    return posts.select("id", posted_at().alias("posted_at"), account_created)


def day_first_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format post timestamps with the collector's day-first pattern."""
    formatted_time = times.format_time(posted_at()).alias("printed")
    return read_table(spark, data_dir, "posts").select("id", formatted_time)


def weekday_first_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format post timestamps with the flat record's weekday-first pattern."""
    formatted_time = times.format_weekday_first(posted_at()).alias("printed")
    return read_table(spark, data_dir, "posts").select("id", formatted_time)


def avro_datums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the archive's flat records as Avro and return them as hex strings."""
    flat_records = records.filter_valid_records(
        records.to_flat_records(_posts(spark, data_dir))
    )
    datum = avro.encode(F.struct(*records.FLAT_COLUMNS), FLAT_RECORD)
    return flat_records.select("id", F.hex(datum).alias("value_hex"))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts", spread=True)


def _filter_deliveries(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    return (
        read_table(spark, data_dir, "posts")
        .filter(wanted)
        .select("id", "received_at", "text")
    )


def _transform_bodies(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    clippings = read_table(spark, data_dir, "clippings", spread=True)
    return clippings.select("clipping_id", step(F.col("body")).alias("body"))


def _run_streaming_step(
    spark: SparkSession, data_dir: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    job = StreamAppender(spark, new_scratch_path(spark, "copy"), step)
    inputs.replay_into(job, data_dir, "raw_messages")
    return job.rows(step(read_table(spark, data_dir, "raw_messages")).schema)
