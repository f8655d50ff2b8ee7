"""Test every CLI subcommand on a small feed. The malformed message is synthetic."""

import shlex

import pytest

from postpulse import schemas
from postpulse.cli import build_parser
from postpulse.jobs.profiles import ProfileTable
from postpulse.plans.catalog import all_queries
from postpulse.sinks.tables import VersionedTable
from postpulse.sources import feeds
from postpulse.sources.lookups import LookupFiles
from tests.builders import (
    as_line,
    timestamp_at,
    make_df,
    make_message,
    make_post,
    make_posts_df,
    make_small_lookups,
)
from tests.comparison import collect_rows

LOOKUP_ARGS = "--stop-words ~/lists/stop_words --polarity ~/lists/polarity --affect ~/lists/affect"
POSTS = [
    make_post(1, "Brasil bom", tags=["a"]),
    make_post(2, "ruim", author=7, posted=5),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to a temporary directory containing the test inputs."""
    messages = [
        make_message(1, POSTS[0]),
        make_message(2, POSTS[1]),
        make_message(3, "{broken"),
    ]
    feeds.message_feed(f"{tmp_path}/lines").land(
        make_df(spark, schemas.RAW_MESSAGES, messages)
    )
    make_posts_df(spark, POSTS).write.parquet(f"{tmp_path}/posts")
    make_df(
        spark, schemas.NOTICES, [(1, timestamp_at(9), "delete", 7, 2)]
    ).write.parquet(f"{tmp_path}/notices")
    edit = (1, timestamp_at(0), "polarity", "put", "brasil", 0, 1, None, None)
    make_df(spark, schemas.LEXICON_EDITS, [edit]).write.parquet(f"{tmp_path}/edits")
    LookupFiles.inside(f"{tmp_path}/lists").write(make_small_lookups(spark))
    (tmp_path / "terms.txt").write_text("bra\nsil,governo")

    def run_command(line):
        args = build_parser().parse_args(shlex.split(line.replace("~", str(tmp_path))))
        args.run(spark, args)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_rows(path, *columns):
        table = VersionedTable(spark, f"{tmp_path}/{path}")
        df = (
            table.read() if table.exists() else spark.read.parquet(f"{tmp_path}/{path}")
        )
        return collect_rows(df, *columns)

    return read_rows


def test_release_edits_collect_and_compact_end_to_end(run, stored, capsys):
    run(f"release-edits --edits ~/edits {LOOKUP_ARGS} --output ~/releases")
    run(
        "collect --once --source ~/lines --terms ~/terms.txt --releases ~/releases --output ~/job"
    )
    for _ in range(2):
        run("compact --store ~/job/words --table ~/compacted")
    assert stored("compacted", "palavra", "positivo", "hour") == [
        ("bom", 1, 0),
        ("brasil", 1, 0),
    ]
    run("list-retired --table ~/compacted")
    run("list-current --table ~/compacted")
    retired_path, current_path = capsys.readouterr().out.splitlines()
    assert retired_path.endswith("part=2024-02-26") and current_path.endswith(
        "part=2024-02-26"
    )
    assert retired_path != current_path


def test_migrate_words_converts_local_time_to_utc(run, stored):
    time_args = "--zone Asia/Kolkata --date-pattern 'yyyy.MM.dd HH:mm:ss'"
    run(
        f"collect --once --source ~/lines --terms ~/terms.txt {LOOKUP_ARGS} {time_args} --output ~/job"
    )
    run(f"migrate-words --store ~/job/words {time_args} --table ~/utc")
    migrated = stored("utc", "createAt", "local_hour", "posted_at")
    assert migrated == [("2024.02.26 05:30:00", 5, timestamp_at(0))] * 2


def test_load_dumps_and_unify_feeds(run, stored, tmp_path, small_data):
    (tmp_path / "dump.txt").write_text(as_line(POSTS[0]) + "\n")
    run("load-dumps --dumps ~/dump.txt --output ~/loaded")
    assert stored("loaded/statuses", "id", "user_id") == [(1, 1)]
    run(
        f"unify-feeds --posts ~/posts --messages {small_data}/raw_messages.parquet"
        f" --records {small_data}/topic_records.parquet --output ~/unified"
    )
    assert set(stored("unified/posts", "feed")) == {("archive",), ("raw",), ("topic",)}


def test_published_records_can_be_consumed(run, stored):
    run(
        "publish-avro --once --source ~/lines --output ~/publisher --destination ~/broker"
        " --topic posts --track brasil --follow 7"
    )
    run(
        "consume-avro --once --source ~/broker --source-topic posts --output ~/consumer"
    )
    assert stored("consumer/records", "id", "text") == [(1, "Brasil bom"), (2, "ruim")]


def test_captured_messages_can_be_read_from_topic(run, stored):
    run(
        "capture --once --source ~/lines --output ~/capture --destination ~/broker"
        " --topic raw --track brasil"
    )
    run("parse --once --source ~/broker --source-topic raw --output ~/parsed")
    assert stored("parsed/rows", "id", "text") == [(1, "Brasil bom")]
    run(
        "land-topic --once --source ~/broker --source-topic raw --max-messages 9 --output ~/landed"
    )
    assert stored("landed/messages", "message_id") == [(1,), (3,)]


@pytest.mark.parametrize(
    ("line", "output", "column", "expected"),
    [
        (
            "relay-hashtags --track brasil --topic t --destination ~/job/t",
            "t",
            "key",
            ["0"],
        ),
        (
            "capture --track ruim --limit 1 --topic t --destination ~/job/t",
            "t",
            "message_id",
            [2],
        ),
        ("parse", "rows", "user_id", [1, 7]),
        ("ingest --export ~/job/copy", "copy", "screen_name", ["user_1", "user_7"]),
        ("live-hashtags --export ~/job/copy", "copy", "tag", ["a"]),
    ],
)
def test_message_feed_jobs(run, stored, line, output, column, expected):
    run(f"{line} --once --source ~/lines --output ~/job")
    assert stored(f"job/{output}", column) == [(value,) for value in expected]


@pytest.mark.parametrize(
    ("line", "output", "column", "expected"),
    [
        (
            f"collect-with-edits --edits ~/edits {LOOKUP_ARGS}",
            "words",
            "positivo",
            [0, 1, 1],
        ),
        (f"log-minutes {LOOKUP_ARGS}", "log", "word_rows", [3]),
        ("drop-repeats", "passed", "id", [1, 2]),
        (
            "match-deletions --notices ~/notices",
            "matches",
            "lifetime_micros",
            [4_000_000],
        ),
        (f"live-windows {LOOKUP_ARGS} --export ~/job/copy", "copy", "posts", [2] * 4),
        ("live-sessions", "sessions", "user_id", [1, 7]),
        (f"live-moods {LOOKUP_ARGS}", "moods", "mood", [-1.0, 1.0]),
    ],
)
def test_post_feed_jobs(run, stored, line, output, column, expected):
    run(f"{line} --once --source ~/posts --output ~/job")
    assert stored(f"job/{output}", column) == [(value,) for value in expected]


def test_post_jobs_accept_parse_output(run, stored):
    run("parse --once --source ~/lines --output ~/parsed")
    run("drop-repeats --once --source ~/parsed/rows --output ~/job")
    assert stored("job/passed", "id") == [(1,), (2,)]


def test_annotate_and_backfill_write_same_words(run, stored):
    run(
        f"annotate --input ~/posts --text-column text {LOOKUP_ARGS} --output ~/annotated"
    )
    run(
        f"backfill --posts ~/posts {LOOKUP_ARGS} --first-date 2024-02-26 --output ~/backfill"
    )
    expected = [("bom",), ("brasil",), ("ruim",)]
    assert (
        stored("annotated", "palavra")
        == stored("backfill/words", "palavra")
        == expected
    )


def test_table_maintenance_commands(spark, run, stored, tmp_path):
    run("store-archive --posts ~/posts --table ~/archive")
    run("apply-notices --notices ~/notices --table ~/archive")
    assert stored("archive", "id") == [(1,)]
    run("load-profiles --posts ~/posts --table ~/profiles")
    assert collect_rows(
        ProfileTable(spark, f"{tmp_path}/profiles").read(), "user_id"
    ) == [(1,), (7,)]
    run(
        f"rescore --posts ~/posts --edits ~/edits {LOOKUP_ARGS} --table ~/scores --output ~/changes"
    )
    assert stored("changes") == [(1, 1, 2, False)]


def test_queries_can_be_listed_and_run_by_name(run, stored, awkward_data, capsys):
    assert all(query.__doc__ for query in all_queries().values())
    run("list-queries")
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    run(
        f"query forecast_term_volume --data {awkward_data} --as-of 2024-02-28 --output ~/out"
    )
    assert {hour.day for (hour,) in stored("out", "hour_start")} == {28}


def test_rejects_incomplete_lookup_arguments(run):
    with pytest.raises(SystemExit, match="--releases"):
        run(
            "annotate --input ~/posts --text-column text --output ~/out --affect ~/lists/affect"
        )
