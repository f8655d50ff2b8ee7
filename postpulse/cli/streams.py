"""Subcommands that run a streaming job until it is stopped or, with `--once`, has caught up."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.cli.options import (
    TIME_OPTIONS,
    LANGUAGE_OPTION,
    LOOKUP_OPTIONS,
    command,
    resolve_lookup_source,
    optional_option,
    required_option,
)
from postpulse.operators.matching import DEFAULT_LANGUAGE, Subscription
from postpulse.operators.messages import deliveries
from postpulse.operators.words import build_dictionary
from postpulse.scratch import materialize
from postpulse.sinks.topics import Destination, open_destination
from postpulse.sources import feeds
from postpulse.sources.lookups import read_term_list
from postpulse.sources.topics import Topic, to_messages
from postpulse.streaming import archive, collector, live, publishers
from postpulse.streaming.base import DEFAULT_INTERVAL, StreamJob
from postpulse.streaming.landing import TopicLanding

_STREAM_OPTIONS = (
    required_option("--source", "folder in which the feed's files land"),
    required_option("--output", "folder for the job's tables and checkpoint"),
    optional_option("--interval", "time between batches", default=DEFAULT_INTERVAL),
    optional_option(
        "--once", "process what has arrived, then stop", action="store_true"
    ),
    optional_option("--max-files", "most files to read in one batch", type=int),
)
_TOPIC_SOURCE_OPTIONS = (
    optional_option(
        "--source-topic", "read this topic from kafka://host:port or a stand-in folder"
    ),
    optional_option(
        "--max-messages", "most messages of the topic to read in one batch", type=int
    ),
    optional_option(
        "--kafka", "Kafka client settings", nargs="+", default=[], metavar="NAME=VALUE"
    ),
)
_MESSAGE_OPTIONS = (
    *_STREAM_OPTIONS,
    *_TOPIC_SOURCE_OPTIONS,
    optional_option(
        "--bare-lines",
        "the files hold stream lines with no wrapper",
        action="store_true",
    ),
)
_PUBLISHER_OPTIONS = (
    *_MESSAGE_OPTIONS,
    required_option(
        "--destination", "kafka://host:port, or a folder that stands in for the broker"
    ),
    required_option("--topic", "the topic to publish to"),
)
_EXPORT_OPTION = optional_option(
    "--export", "new folder for a plain Parquet copy of the final table"
)
_TRACK_OPTION = required_option("--track", "terms to track", nargs="+", metavar="TERM")


@command(
    *_MESSAGE_OPTIONS,
    *LOOKUP_OPTIONS,
    LANGUAGE_OPTION,
    required_option("--terms", "comma-separated file of tracked terms"),
    optional_option(
        "--preview", "rows to log per batch", type=int, default=collector.PREVIEW_ROWS
    ),
    *TIME_OPTIONS,
)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Score every word of the tracked posts in a message feed."""
    terms = read_term_list(spark, args.terms)
    lookup_source = resolve_lookup_source(spark, args)
    job = collector.SentimentCollector(
        spark,
        args.output,
        terms,
        lookup_source.read,
        args.language,
        args.preview,
        args.zone,
        args.date_pattern,
    )
    _run_streaming_job(job, _read_message_stream(spark, args), args)


@command(
    *_PUBLISHER_OPTIONS,
    optional_option("--track", "terms to track", nargs="+", default=[], metavar="TERM"),
    optional_option(
        "--follow", "accounts to follow", nargs="+", default=[], type=int, metavar="ID"
    ),
)
def publish_avro(spark: SparkSession, args: Namespace) -> None:
    """Publish tracked or followed posts as flat Avro records."""
    destination = _destination(args, acks="1")
    subscription = Subscription(args.track, args.follow)
    job = publishers.AvroPublisher(
        spark, args.output, destination, args.topic, subscription
    )
    _run_streaming_job(job, _read_message_stream(spark, args), args)


@command(
    *_PUBLISHER_OPTIONS,
    _TRACK_OPTION,
    optional_option("--language", "post language", default=DEFAULT_LANGUAGE),
)
def relay_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Publish each tracked post's text once per hashtag, with sequential message keys."""
    subscription = Subscription(track=args.track, languages=[args.language])
    job = publishers.HashtagRelay(
        spark, args.output, _destination(args), args.topic, subscription
    )
    _run_streaming_job(job, _read_message_stream(spark, args), args)


@command(
    *_PUBLISHER_OPTIONS,
    _TRACK_OPTION,
    optional_option(
        "--limit", "lines to capture", type=int, default=publishers.CAPTURE_LIMIT
    ),
)
def capture(spark: SparkSession, args: Namespace) -> None:
    """Publish the first lines of a tracked feed unchanged, then stop."""
    job = publishers.RawCapture(
        spark, args.output, _destination(args), args.topic, args.track, args.limit
    )
    _run_streaming_job(job, _read_message_stream(spark, args), args)


@command(*_MESSAGE_OPTIONS)
def parse(spark: SparkSession, args: Namespace) -> None:
    """Parse a message feed into one typed row per delivery, which the reports read as posts."""
    _run_streaming_job(
        archive.StreamAppender(spark, args.output, deliveries),
        _read_message_stream(spark, args),
        args,
    )


@command(*_MESSAGE_OPTIONS, _EXPORT_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge a message feed into an archive with one row per post."""
    job = archive.PostIngest(spark, args.output)
    _run_streaming_job(job, _read_message_stream(spark, args), args, job.posts)


@command(*_STREAM_OPTIONS, *_TOPIC_SOURCE_OPTIONS)
def consume_avro(spark: SparkSession, args: Namespace) -> None:
    """Decode flat Avro records into a table."""
    if args.source_topic:
        stream = _read_topic_stream(spark, args)
    else:
        stream = feeds.record_feed(args.source).stream(spark, args.max_files)
    _run_streaming_job(archive.AvroConsumer(spark, args.output), stream, args)


@command(*_STREAM_OPTIONS, *_TOPIC_SOURCE_OPTIONS)
def land_topic(spark: SparkSession, args: Namespace) -> None:
    """Write a topic's raw messages to hourly folders and log the consumer lag per partition."""
    if not args.source_topic:
        raise SystemExit("Name the topic with --source-topic.")
    job = TopicLanding(spark, args.output, _topic(args).end_offsets(spark))
    _run_streaming_job(job, _read_topic_stream(spark, args), args)


@command(
    *_STREAM_OPTIONS,
    *LOOKUP_OPTIONS,
    LANGUAGE_OPTION,
    required_option("--edits", "Parquet log of edits to the lists"),
)
def collect_with_edits(spark: SparkSession, args: Namespace) -> None:
    """Score a post feed using the word lists as of each post's arrival time."""
    job = collector.PointInTimeCollector(
        spark,
        args.output,
        resolve_lookup_source(spark, args).read,
        lambda session: session.read.parquet(args.edits),
        args.language,
    )
    _run_streaming_job(job, _posts(spark, args), args)


@command(*_STREAM_OPTIONS, *LOOKUP_OPTIONS, LANGUAGE_OPTION, _EXPORT_OPTION)
def log_minutes(spark: SparkSession, args: Namespace) -> None:
    """Log per-minute post and word row counts for a post feed."""
    job = collector.MinuteCountLogger(
        spark, args.output, resolve_lookup_source(spark, args).read, args.language
    )
    _run_streaming_job(job, _posts(spark, args), args, job.entries)


@command(*_STREAM_OPTIONS)
def drop_repeats(spark: SparkSession, args: Namespace) -> None:
    """Drop duplicate deliveries from a post feed."""
    _run_streaming_job(
        archive.DuplicateFilter(spark, args.output), _posts(spark, args), args
    )


@command(
    *_STREAM_OPTIONS,
    required_option("--notices", "folder in which compliance notices land"),
    _EXPORT_OPTION,
)
def match_deletions(spark: SparkSession, args: Namespace) -> None:
    """Match deletion notices to the posts in a post feed."""
    job = archive.DeletionMatcher(spark, args.output)
    notices = feeds.notice_feed(args.notices).stream(spark, args.max_files)
    _run_streaming_job(job, job.events(_posts(spark, args), notices), args, job.matches)


@command(*_STREAM_OPTIONS, *LOOKUP_OPTIONS, _EXPORT_OPTION)
def live_windows(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a post feed's sentiment per language over sliding windows."""
    job = live.SentimentWindows(spark, args.output, _dictionary(spark, args))
    _run_streaming_job(job, _posts(spark, args), args, job.windows)


@command(*_MESSAGE_OPTIONS, _EXPORT_OPTION)
def live_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Track the top hashtags per hour in a message feed."""
    job = live.HashtagLeaderboard(spark, args.output)
    _run_streaming_job(job, _read_message_stream(spark, args), args, job.leaderboard)


@command(*_STREAM_OPTIONS, _EXPORT_OPTION)
def live_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a post feed by author."""
    job = live.AuthorSessions(spark, args.output)
    _run_streaming_job(job, _posts(spark, args), args, job.sessions)


@command(*_STREAM_OPTIONS, *LOOKUP_OPTIONS, _EXPORT_OPTION)
def live_moods(spark: SparkSession, args: Namespace) -> None:
    """Track each author's mood and negative streaks in a post feed."""
    job = live.AuthorMood(spark, args.output, _dictionary(spark, args))
    _run_streaming_job(job, _posts(spark, args), args, job.moods)


def _run_streaming_job(
    job: StreamJob,
    stream: DataFrame,
    args: Namespace,
    read_table: Callable[[], DataFrame] | None = None,
) -> None:
    if args.once:
        job.catch_up(stream)
    else:
        job.run(stream, args.interval)
    if read_table and args.export:
        read_table().write.parquet(args.export)


def _topic(args: Namespace) -> Topic:
    return Topic(args.source, args.source_topic, _parse_kafka_options(args))


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _topic(args).stream(spark, args.max_messages, args.max_files)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source_topic:
        return to_messages(_read_topic_stream(spark, args))
    if args.bare_lines:
        return feeds.read_raw_line_stream(spark, args.source, args.max_files)
    return feeds.message_feed(args.source).stream(spark, args.max_files)


def _posts(spark: SparkSession, args: Namespace) -> DataFrame:
    return feeds.post_feed(args.source).stream(spark, args.max_files)


def _dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot the dictionary at startup so that running totals use a single version."""
    return materialize(
        build_dictionary(*resolve_lookup_source(spark, args).read(spark))
    )


def _destination(args: Namespace, acks: str = "all") -> Destination:
    return open_destination(args.destination, acks, _parse_kafka_options(args))


def _parse_kafka_options(args: Namespace) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in args.kafka)


COMMANDS = (
    collect,
    publish_avro,
    relay_hashtags,
    capture,
    parse,
    ingest,
    consume_avro,
    land_topic,
    collect_with_edits,
    log_minutes,
    drop_repeats,
    match_deletions,
    live_windows,
    live_hashtags,
    live_sessions,
    live_moods,
)
