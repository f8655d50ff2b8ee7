"""Tests for streaming job restarts and crash recovery. Malformed lines are synthetic."""

import json
import logging
from collections import Counter
from functools import partial
from threading import get_ident

import pytest
from pyspark.errors import StreamingQueryException

from postpulse import schemas
from postpulse.operators.matching import Subscription
from postpulse.operators.words import build_dictionary
from postpulse.plans import collection, inputs, live
from postpulse.session import BATCH_SETTINGS
from postpulse.sinks.tables import UpsertTable, VersionedTable
from postpulse.sinks.topics import FolderDestination
from postpulse.sources import feeds
from postpulse.sources.lookups import LookupFiles
from postpulse.sources.tables import read_table, table_location
from postpulse.sources.topics import Topic
from postpulse.streaming.archive import DeletionMatcher, PostIngest, DuplicateFilter
from postpulse.streaming.base import StreamJob
from postpulse.streaming.collector import SentimentCollector
from postpulse.streaming.landing import TopicLanding
from postpulse.streaming.live import (
    AuthorMood,
    AuthorSessions,
    HashtagLeaderboard,
    SentimentWindows,
)
from postpulse.streaming.publishers import AvroPublisher, HashtagRelay, RawCapture
from tests.builders import (
    as_line,
    timestamp_at,
    make_df,
    make_message,
    make_post,
    make_small_lookups,
)
from tests.comparison import assert_matches_sql, collect_rows
from tests.concurrency import run_checks_concurrently
from tests.test_queries_against_sql import SQL_BY_QUERY

HOUR, DAY = 3_600, 86_400


class Crash(Exception):
    """Simulated failure of the process running a job."""


def process_rows(spark, job, feed, *rows):
    feed.land(make_df(spark, feed.schema, rows).coalesce(1))
    job.catch_up(feed.stream(spark))


def read_parquet_rows(spark, path, *columns):
    return collect_rows(spark.read.parquet(str(path)), *columns)


def resume_after_crashes(monkeypatch, inject_fault=lambda job: None):
    """Patch `catch_up` to restart a job until it succeeds. Return crash counts per thread."""
    original_catch_up = StreamJob.catch_up
    crash_counts = Counter()

    def catch_up_with_retries(job, stream):
        inject_fault(job)
        while True:
            try:
                return original_catch_up(job, stream)
            except StreamingQueryException as error:
                assert "Crash" in str(error)
                crash_counts[get_ident()] += 1

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retries)
    return crash_counts


def crash_after_next_batch(job):
    def process_then_crash(batch_df, batch_id):
        del job.process
        job.process(batch_df, batch_id)
        raise Crash

    job.process = process_then_crash


@pytest.fixture(scope="module")
def crashed_runs(request, spark, awkward_data):
    def check_query(query):
        crash_counts[get_ident()] = 0
        assert_matches_sql(
            query(spark, awkward_data), awkward_data, SQL_BY_QUERY[query]
        )
        assert crash_counts[get_ident()] >= 3

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(inputs, "replay_into", partial(inputs.replay_into, parts=5))
        crash_counts = resume_after_crashes(monkeypatch, crash_after_next_batch)
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize(
    "query",
    [
        collection.sentiment_collector,
        collection.collector_lookup_refresh,
        collection.minute_batch_log,
        collection.hashtag_relay,
        collection.raw_capture,
        collection.ingest_post_archive,
        live.stream_first_deliveries,
        live.stream_sentiment_windows,
        live.stream_top_hashtags,
        live.stream_author_sessions,
        live.stream_author_mood,
        live.stream_deletion_matches,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unaffected_by_batch_boundaries_and_crashes(
    request, crashed_runs, query
):
    crashed_runs[request.node.name].result()


@pytest.mark.parametrize(
    "query", [collection.avro_publisher, collection.consume_avro_topic]
)
def test_avro_records_are_unaffected_by_batch_boundaries_and_crashes(
    spark, small_data, monkeypatch, query
):
    single_batch_rows = collect_rows(query(spark, small_data))
    monkeypatch.setattr(inputs, "replay_into", partial(inputs.replay_into, parts=2))
    crash_counts = resume_after_crashes(monkeypatch, crash_after_next_batch)
    assert collect_rows(query(spark, small_data)) == single_batch_rows
    assert crash_counts.total() == 2


@pytest.mark.parametrize("publisher", [HashtagRelay, AvroPublisher])
def test_large_table_is_replayed_in_multiple_batches(
    spark, tmp_path, monkeypatch, publisher
):
    for message_id in (3, 1, 2):
        message_df = make_df(
            spark,
            schemas.RAW_MESSAGES,
            [make_message(message_id, make_post(message_id, tags=["a"]))],
        )
        message_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/raw_messages.parquet"
        )
    table_bytes = table_location(spark, str(tmp_path), "raw_messages").size()
    bytes_per_core = 2 * table_bytes // (5 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(inputs, "REPLAY_BYTES_PER_CORE", bytes_per_core)
    topic = FolderDestination(f"{tmp_path}/topic")
    job = publisher(spark, f"{tmp_path}/job", topic, "posts", Subscription())
    inputs.replay_into(job, str(tmp_path), "raw_messages")
    batch_ids, message_ids = zip(
        *read_parquet_rows(spark, topic.folder, "batch_id", "message_id"), strict=True
    )
    assert batch_ids == (0, 1, 2)
    assert message_ids == ((1, 2, 3) if job.needs_arrival_order else (3, 1, 2))


def test_batch_is_republished_with_same_keys_after_crash(spark, tmp_path, monkeypatch):
    published = []

    class FailingBroker:
        def publish(self, messages, batch_id):
            published.append(collect_rows(messages, "key", "hashtag"))
            if len(published) == 2:
                raise Crash

    resume_after_crashes(monkeypatch)
    job = HashtagRelay(
        spark, f"{tmp_path}/job", FailingBroker(), "tags", Subscription()
    )
    feed = feeds.message_feed(f"{tmp_path}/feed")
    process_rows(spark, job, feed, make_message(1, make_post(1, tags=["a"])))
    process_rows(
        spark,
        job,
        feed,
        make_message(3, make_post(3, tags=["c"])),
        make_message(2, make_post(2, tags=["b"])),
    )
    assert published == [
        [("0", "a")],
        [("1", "b"), ("2", "c")],
        [("1", "b"), ("2", "c")],
    ]


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_data):
    original_upsert = UpsertTable.upsert
    attempted = set()

    def upsert_on_second_attempt(table, df, batch_id):
        if (table, batch_id) not in attempted:
            attempted.add((table, batch_id))
            raise Crash
        original_upsert(table, df, batch_id)

    def check_query(query):
        crash_counts[get_ident()] = 0
        assert_matches_sql(
            query(spark, awkward_data), awkward_data, SQL_BY_QUERY[query]
        )
        assert crash_counts[get_ident()]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(UpsertTable, "upsert", upsert_on_second_attempt)
        monkeypatch.setattr(inputs, "replay_into", partial(inputs.replay_into, parts=2))
        crash_counts = resume_after_crashes(monkeypatch)
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize(
    "query",
    [
        live.stream_first_deliveries,
        live.stream_sentiment_windows,
        live.stream_top_hashtags,
        live.stream_author_sessions,
        live.stream_author_mood,
        live.stream_deletion_matches,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unaffected_by_crash_between_table_writes(
    request, interrupted_runs, query
):
    interrupted_runs[request.node.name].result()


def test_collector_reloads_lookups_and_skips_empty_batches(spark, tmp_path, caplog):
    lookup_files = LookupFiles.inside(str(tmp_path / "lists"))
    lookup_files.write(make_small_lookups(spark))
    feed = feeds.message_feed(str(tmp_path / "feed"))
    job = SentimentCollector(
        spark, str(tmp_path / "job"), ["bom"], lookup_files.read, preview_rows=1
    )

    process_rows(
        spark,
        job,
        feed,
        make_message(1, "{broken"),
        make_message(2, make_post(1, "untracked")),
    )
    assert not (tmp_path / "job/words").exists()
    with caplog.at_level(logging.INFO, "postpulse"):
        process_rows(spark, job, feed, make_message(3, make_post(2, "bom dia")))
    assert (
        len(
            [record for record in caplog.records if record.name.startswith("postpulse")]
        )
        == 1
    )

    (tmp_path / "lists/stop_words/more.txt").write_text("bom\n")
    lexicon_entry_df = make_df(spark, schemas.POLARITY_LEXICON, [("dia", 0, 1)])
    lexicon_entry_df.write.mode("append").parquet(lookup_files.polarity)
    process_rows(
        spark, job, feed, make_message(4, make_post(3, "bom dia"), received=HOUR)
    )

    assert collect_rows(job.words(), "id", "palavra", "positivo") == [
        (2, "bom", 1),
        (2, "dia", None),
        (3, "dia", 1),
    ]
    assert (tmp_path / "job/words/dt=2024-02-26/hour=1/batch_id=2").is_dir()


def test_publisher_stores_rejects_and_echoes_published_records(spark, tmp_path):
    topic = FolderDestination(str(tmp_path / "topic"))
    subscription = Subscription(track=["brasil"])
    job = AvroPublisher(spark, str(tmp_path / "job"), topic, "posts", subscription)
    messages = (
        make_message(1, make_post(1)),
        make_message(2, make_post(2, source=None)),
        make_message(3, "{broken"),
    )
    process_rows(spark, job, feeds.message_feed(str(tmp_path / "feed")), *messages)
    assert read_parquet_rows(spark, topic.folder, "message_id", "key") == [(1, None)]
    assert read_parquet_rows(spark, tmp_path / "job/rejects", "id", "faults") == [
        (2, "source")
    ]
    ((echoed_json,),) = collect_rows(
        spark.read.text(str(tmp_path / "job/echo")), "value"
    )
    assert (
        json.loads(echoed_json)["user_profile_image_url_https"]
        == "http://example.org/a.png"
    )


def test_relay_resumes_key_counter_after_restart(spark, tmp_path):
    topic = FolderDestination(str(tmp_path / "topic"))
    feed = feeds.message_feed(f"{tmp_path}/feed")
    make_job = partial(
        HashtagRelay, spark, str(tmp_path / "job"), topic, "tags", Subscription()
    )
    process_rows(
        spark, make_job(), feed, make_message(1, make_post(1, "one", tags=["a", "a"]))
    )
    process_rows(
        spark, make_job(), feed, make_message(2, '{"delete":{"status":{"id":3}}}')
    )
    process_rows(
        spark, make_job(), feed, make_message(3, make_post(3, "three", tags=["b"]))
    )
    published = read_parquet_rows(spark, topic.folder, "key", "value")
    assert published == [("0", "one"), ("1", "one"), ("2", "three")]
    assert read_parquet_rows(spark, tmp_path / "job/notices", "kind", "status_id") == [
        ("delete", 3)
    ]


def test_capture_stops_at_limit_and_stays_stopped_after_restart(spark, tmp_path):
    topic = FolderDestination(str(tmp_path / "topic"))
    feed = feeds.message_feed(f"{tmp_path}/feed")
    make_job = partial(
        RawCapture, spark, str(tmp_path / "job"), topic, "raw", ["brasil"], limit=3
    )
    process_rows(
        spark,
        make_job(),
        feed,
        make_message(1, ""),
        make_message(2, None),
        make_message(3, make_post(1, "other")),
    )
    for message_ids in ([7, 6, 5], [8]):
        feed.land(
            make_df(
                spark, feed.schema, [make_message(n, make_post(n)) for n in message_ids]
            )
        )
        make_job().run(feed.stream(spark), interval="1 second")
        assert read_parquet_rows(spark, topic.folder, "message_id") == [
            (1,),
            (5,),
            (6,),
        ]
    assert not spark.streams.active


def test_ingest_separates_notices_and_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    lines = [
        as_line(make_post(1)),
        as_line(make_post(1)),
        '{"limit":{"track":1}}',
        "{}",
        "{broken",
    ]
    (tmp_path / "feed/lines.json").write_text("\n".join(lines))
    job = PostIngest(spark, str(tmp_path / "job"))
    job.catch_up(feeds.read_raw_line_stream(spark, str(tmp_path / "feed")))
    assert collect_rows(job.posts(), "id", "deliveries") == [(1, 2)]
    assert read_parquet_rows(spark, tmp_path / "job/notices", "kind") == [("limit",)]
    assert read_parquet_rows(spark, tmp_path / "job/quarantine", "kind", "payload") == [
        ("malformed", "{broken"),
        ("unknown", "{}"),
    ]


def test_job_preserves_caller_session_config(spark, awkward_data):
    session = spark.newSession()
    for key in BATCH_SETTINGS:
        session.conf.unset(key)
    original_conf = session.conf.getAll
    assert collect_rows(collection.raw_capture(session, awkward_data))
    assert session.conf.getAll == original_conf


def test_raw_lines_preserve_file_order(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/lines.txt").write_bytes(b"z\r\n\r\nz\r\na\r\nleft over\r\n")
    topic = FolderDestination(f"{tmp_path}/topic")
    job = RawCapture(spark, f"{tmp_path}/job", topic, "raw", ["brasil"], limit=4)
    job.catch_up(feeds.read_raw_line_stream(spark, f"{tmp_path}/feed"))
    captured = read_parquet_rows(spark, topic.folder, "message_id", "value")
    assert [line for _, line in captured] == ["z", "", "z", "a"]


def test_duplicates_extend_state_ttl_and_expired_ids_are_evicted(spark, tmp_path):
    job = DuplicateFilter(spark, str(tmp_path / "job"))
    feed = feeds.post_feed(f"{tmp_path}/feed")
    for received in (5, 5, DAY + 5, 2 * DAY + 5, 3 * DAY + 6):
        feed.land(
            make_df(spark, feed.schema, [make_post(1, received=received)]).coalesce(1)
        )
    job.catch_up(feed.stream(spark, max_files_per_batch=1))
    process_rows(spark, job, feed, make_post(2, received=9 * DAY))
    assert collect_rows(job.passed(), "id", "received_at") == [
        (1, timestamp_at(5)),
        (1, timestamp_at(3 * DAY + 6)),
        (2, timestamp_at(9 * DAY)),
    ]
    process_rows(spark, job, feed, make_post(3, received=8 * DAY - 1))
    process_rows(
        spark, job, feed, *(make_post(n, received=9 * DAY - 5 * HOUR) for n in (2, 4))
    )
    assert collect_rows(job.late(), "id") == [(3,)]
    assert collect_rows(job.passed(), "id") == [(1,), (1,), (2,), (4,)]
    state_df = VersionedTable(spark, f"{tmp_path}/job/sightings").read()
    assert set(collect_rows(state_df, "id")) == {(2,), (4,)}


def test_leaderboard_includes_late_arriving_file(spark, tmp_path):
    job = HashtagLeaderboard(spark, f"{tmp_path}/job")
    feed = feeds.message_feed(f"{tmp_path}/feed")
    for ids, received in [([1], 0), ([2], 5 * HOUR), ([3], 5 * HOUR), ([1, 4], 60)]:
        process_rows(
            spark,
            job,
            feed,
            *(make_message(n, make_post(n, tags=["a"]), received) for n in ids),
        )
    assert collect_rows(job.leaderboard()) == [
        (timestamp_at(0), 1, "a", 2),
        (timestamp_at(5 * HOUR), 1, "a", 2),
    ]


def test_mood_is_unaffected_by_batch_boundary_between_equal_timestamps(spark, tmp_path):
    job = AuthorMood(
        spark, f"{tmp_path}/job", build_dictionary(*make_small_lookups(spark))
    )
    feed = feeds.post_feed(f"{tmp_path}/feed")
    process_rows(spark, job, feed, make_post(2, "ruim"))
    process_rows(spark, job, feed, make_post(1, "bom"))
    assert collect_rows(job.moods()) == [(1, 2, 0.5, 1, 1, 2)]
    process_rows(spark, job, feed, make_post(0, "ruim", received=1))
    assert collect_rows(job.moods()) == [(1, 3, 0.125, 2, 2, 0)]


def test_replay_scans_table_at_most_twice_and_stops_when_capture_finishes(
    spark, tmp_path, awkward_data, monkeypatch
):
    messages_df = read_table(spark, awkward_data, "raw_messages")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        inputs,
        "read_table",
        lambda *_: messages_df.mapInArrow(count_rows, messages_df.schema),
    )
    job = RawCapture(
        spark, str(tmp_path), FolderDestination(f"{tmp_path}/t"), "raw", ["bom"], 5
    )
    inputs.replay_into(job, awkward_data, "raw_messages", parts=6)
    assert rows_read.value == 2 * messages_df.count()
    assert (
        len(list(tmp_path.glob("checkpoint/offsets/[0-9]*"))) == 1 and job.is_finished()
    )


def test_backlog_is_consumed_in_bounded_batches_and_lag_is_logged(spark, tmp_path):
    schema = (
        "topic STRING, value BINARY, message_id BIGINT, partition BIGINT, offset BIGINT"
    )
    for message_id, (partition, offset) in enumerate([(0, 0), (0, 1), (1, 0)]):
        message_df = make_df(
            spark, schema, [("raw", None, message_id, partition, offset)]
        )
        message_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    topic = Topic(f"{tmp_path}/topic", "raw")
    job = TopicLanding(spark, f"{tmp_path}/job", topic.end_offsets(spark))
    crash_after_next_batch(job)
    with pytest.raises(StreamingQueryException):
        job.catch_up(topic.stream(spark, max_messages=2))
    job.catch_up(topic.stream(spark, max_messages=2))
    assert collect_rows(job.messages(), "message_id", "batch_id") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
    assert collect_rows(job.progress()) == [
        (0, 0, 1, 0),
        (0, 1, None, 1),
        (1, 0, 1, 0),
        (1, 1, 0, 0),
    ]


def test_posts_with_late_or_null_event_time_go_to_side_output(
    spark, tmp_path, awkward_data
):
    job = SentimentWindows(
        spark, str(tmp_path / "job"), inputs.dictionary(spark, awkward_data)
    )
    rows = (
        make_post(1, "bom", received=600),
        make_post(2, received=601),
        make_post(3, created_at=None),
    )
    process_rows(spark, job, feeds.post_feed(f"{tmp_path}/feed"), *rows)
    assert read_parquet_rows(spark, tmp_path / "job/untimely", "id") == [(2,), (3,)]
    assert collect_rows(job.windows(), "window_start", "mean_score") == [
        (timestamp_at(slide_index * 900), 1.0) for slide_index in range(-3, 1)
    ]


def test_late_post_merges_sessions_across_midnight(spark, tmp_path):
    job = AuthorSessions(spark, str(tmp_path / "job"))
    feed = feeds.post_feed(f"{tmp_path}/feed")
    process_rows(
        spark,
        job,
        feed,
        make_post(1, posted=DAY - 1_000),
        make_post(3, posted=DAY + 2_600),
    )
    assert len(collect_rows(job.sessions())) == 2
    process_rows(
        spark, job, feed, make_post(2, posted=DAY + 800, received=DAY + 9 * HOUR)
    )
    assert collect_rows(job.sessions()) == [
        (1, timestamp_at(DAY - 1_000), timestamp_at(DAY + 2_600), 3, 1)
    ]


def test_deletion_notice_is_matched_when_post_stream_catches_up(spark, tmp_path):
    post_feed = feeds.post_feed(f"{tmp_path}/posts")
    notice_feed = feeds.notice_feed(f"{tmp_path}/notices")
    job = DeletionMatcher(spark, str(tmp_path / "job"))
    event_stream = job.events(post_feed.stream(spark), notice_feed.stream(spark))
    deletions = [
        (1, timestamp_at(DAY), "delete", None, 5),
        (2, timestamp_at(9 * DAY), "delete", None, 5),
    ]
    notice_feed.land(make_df(spark, notice_feed.schema, deletions))
    job.catch_up(event_stream)
    assert collect_rows(job.matches(), "notice_id", "matched") == [
        (1, False),
        (2, False),
    ]
    post_feed.land(make_df(spark, post_feed.schema, [make_post(5)]))
    job.catch_up(event_stream)
    assert collect_rows(job.matches(), "notice_id", "lifetime_micros") == [
        (1, DAY * 10**6),
        (2, None),
    ]


def test_matcher_evicts_expired_events_and_routes_late_events_to_side_output(
    spark, tmp_path
):
    job = DeletionMatcher(spark, str(tmp_path), lateness_seconds=DAY)
    for batch_id, day in enumerate([0, 9, 7]):
        posts_df = make_df(spark, schemas.POSTS, [make_post(day, received=day * DAY)])
        notices_df = make_df(
            spark,
            schemas.NOTICES,
            [(day, timestamp_at(day * DAY), "delete", None, day)],
        )
        job.process(job.events(posts_df, notices_df), batch_id)
    events_table = UpsertTable(spark, f"{tmp_path}/events", None)
    for _ in range(5):
        events_table.upsert(events_table.read().limit(0))
    job.maintain()
    assert set(collect_rows(events_table.read(), "status_id")) == {(7,), (9,)}
    assert read_parquet_rows(spark, tmp_path / "late", "status_id") == [(7,)] * 2
    assert collect_rows(job.matches(), "matched") == [(True,)] * 3
