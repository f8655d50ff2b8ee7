"""Tests for batch job outputs and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import avro
from postpulse.jobs import (
    compliance,
    curation,
    dumps,
    exports,
    unification,
    word_tables,
)
from postpulse.jobs.profiles import ProfileTable
from postpulse.operators import records
from postpulse.operators.lexicons import apply_edits, union_lexicons
from postpulse.operators.words import build_dictionary
from postpulse.plans import inputs
from postpulse.sinks.folders import write_batch
from postpulse.sinks.tables import VersionedTable
from postpulse.sources.lookups import LookupReleases
from postpulse.sources.tables import read_table
from tests.builders import (
    as_line,
    timestamp_at,
    make_df,
    make_message,
    make_post,
    make_posts_df,
    make_small_lookups,
    make_user,
)
from tests.comparison import collect_rows

DAY = 86_400
MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)


def read_parquet_rows(spark, path, *columns):
    return collect_rows(spark.read.parquet(str(path)), *columns)


def test_annotate_table_writes_nothing_when_no_words_remain(spark, tmp_path):
    def run_annotate(text):
        df = make_df(spark, "title STRING", [(text,)])
        return word_tables.annotate_table(
            df, "title", make_small_lookups(spark), str(tmp_path)
        )

    assert collect_rows(run_annotate("que de")) == [] and not any(tmp_path.iterdir())
    assert collect_rows(run_annotate("bom")) == [("bom", "bom", 0, 1, 7.5, 4.25)]
    assert len(list(tmp_path.glob("run_date=*/run_hour=*/run=*"))) == 1


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def run_backfill(word, **date_range):
        rows = [
            make_post(1, word, received=3 * DAY),
            make_post(2, word, posted=DAY),
            make_post(3, word, created_at="ontem"),
        ]
        posts_df = make_posts_df(spark, rows)
        lookups = make_small_lookups(spark)
        words_df = word_tables.backfill_words(
            posts_df, lookups, str(tmp_path), **date_range
        )
        return collect_rows(words_df, "id", "dt", "palavra")

    assert (
        run_backfill("bom")
        == run_backfill("bom")
        == [(1, MONDAY, "bom"), (2, TUESDAY, "bom")]
    )
    assert run_backfill("ruim", first_date=MONDAY, last_date=MONDAY) == [
        (1, MONDAY, "ruim"),
        (2, TUESDAY, "bom"),
    ]
    assert collect_rows(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(), "id"
    ) == [(3,)]
    assert run_backfill("que", first_date=TUESDAY) == [(1, MONDAY, "ruim")]


def test_compaction_preserves_rows_and_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path / "store")
    table = VersionedTable(spark, str(tmp_path / "table"))
    for batch_id in range(4):
        rows = [("bom", day, batch_id // 2) for day in (MONDAY, MONDAY, TUESDAY)]
        words_df = make_df(spark, "palavra STRING, dt DATE, hour INT", rows)
        write_batch(words_df, store_path, batch_id, ["dt", "hour"])
    word_tables.compact_batches(spark, store_path, table, [MONDAY])
    assert table.partitions() == [str(MONDAY)]
    word_tables.compact_batches(spark, store_path, table)
    assert collect_rows(table.read()) == read_parquet_rows(
        spark, store_path, "palavra", "dt", "hour"
    )
    assert len(table.read().inputFiles()) == 2


def test_compaction_is_not_committed_on_row_count_mismatch(spark, tmp_path):
    class LossyTable(VersionedTable):
        def replace_partitions(self, df, *args, **kwargs):
            super().replace_partitions(df.distinct(), *args, **kwargs)

    words_df = make_df(
        spark, "palavra STRING, dt DATE, hour INT", [("bom", MONDAY, 0)] * 2
    )
    write_batch(words_df, str(tmp_path / "store"), 0, ["dt", "hour"])
    table = LossyTable(spark, str(tmp_path / "table"))
    with pytest.raises(RuntimeError, match="row count"):
        word_tables.compact_batches(spark, str(tmp_path / "store"), table)
    assert not table.exists()


def test_notices_rewrite_only_affected_partitions_and_apply_to_later_loads(
    spark, tmp_path
):
    point = {"type": "Point", "coordinates": [1.0, 2.0]}
    rows = [make_post(n, author=n, posted=n * DAY, coordinates=point) for n in range(3)]
    notices_df = make_df(
        spark,
        schemas.NOTICES,
        [
            (1, timestamp_at(0), "delete", None, 0),
            (2, timestamp_at(0), "scrub_geo", 1, 9),
        ],
    )
    archive = VersionedTable(spark, str(tmp_path))
    compliance.store_archive(make_posts_df(spark, rows), archive)
    assert compliance.apply_notices(archive, notices_df) == [str(MONDAY), str(TUESDAY)]
    assert compliance.apply_notices(archive, notices_df) == []

    later_load = [*rows[:2], make_post(5, author=1, posted=2 * DAY, coordinates=point)]
    compliance.store_archive(make_posts_df(spark, later_load), archive)
    assert collect_rows(archive.read(), "id", "scrubbed", "latitude") == [
        (1, True, None),
        (2, False, 2.0),
        (5, True, None),
    ]


def test_delete_notice_before_initial_load_excludes_post(spark, tmp_path):
    archive = VersionedTable(spark, str(tmp_path))
    compliance.apply_notices(
        archive, make_df(spark, schemas.NOTICES, [(1, timestamp_at(0), "delete", 9, 1)])
    )
    compliance.store_archive(
        make_posts_df(spark, [make_post(1), make_post(2)]), archive
    )
    assert (
        collect_rows(archive.read(), "id") == [(2,)] and archive.retired_folders() == []
    )


def test_migration_of_non_hive_partitions_is_idempotent(spark, tmp_path):
    # DST ended in New York that night, so 1:30 is ambiguous. Its first occurrence is 5:30 UTC.
    rows = [{"id": 1, "createAt": "Nov 3, 2024 1:30:00 AM"}] * 2 + [{"id": 2}]
    batch_dir = tmp_path / "store/2024-11-03/9/1730642400000"
    make_df(spark, schemas.COMPACT_POSTS, rows).write.parquet(str(batch_dir))
    table = VersionedTable(spark, f"{tmp_path}/table")
    time_args = ("America/New_York", "MMM d, yyyy h:mm:ss a")
    sunday = date(2024, 11, 3)
    for _ in range(2):
        migrated_df = word_tables.migrate_word_store(
            spark, f"{tmp_path}/store", *time_args, table
        )
        assert collect_rows(
            migrated_df, "id", "local_dt", "local_hour", "posted_at", "dt"
        ) == [
            *[(1, sunday, 9, datetime(2024, 11, 3, 5, 30), sunday)] * 2,
            (2, sunday, 9, None, None),
        ]


@pytest.mark.parametrize("part_bytes", [9_001, 10**6])
def test_dump_index_is_independent_of_partition_size(spark, tmp_path, part_bytes):
    # The malformed lines are synthetic.
    status = '{"id":7,"text":"é"}'.encode()
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps/2024-02-26.txt").write_bytes(
        (status + b"\r\n\na\rb\n") * 4_000 + b"{cut"
    )
    (tmp_path / "dumps/undated").write_bytes(b"\xef\xbb\xbf{}\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    index_df = dumps.load_dumps(session, f"{tmp_path}/dumps", f"{tmp_path}/out")
    expected_block = [
        (0, 20, "status", 7),
        (22, 0, "malformed", None),
        (23, 3, "malformed", None),
    ]
    assert collect_rows(index_df.drop("file")) == [(None, 1, 3, 2, "unknown", None)] + [
        (MONDAY, n + 1, n // 3 * 27 + offset, *rest)
        for n, (offset, *rest) in enumerate(expected_block * 4_000)
    ]
    statuses_df = VersionedTable(spark, f"{tmp_path}/out/statuses").read()
    assert collect_rows(statuses_df, "line_no", "text") == [
        (n, "é") for n in range(1, 12_000, 3)
    ]
    quarantined_rows = collect_rows(
        VersionedTable(spark, f"{tmp_path}/out/quarantine").read()
    )
    assert [row[2:] for row in quarantined_rows[-2:]] == [
        (12_000, "a\rb"),
        (12_001, "{cut"),
    ]


def test_unify_feeds_merges_by_priority_and_nulls_only_topic_placeholders(
    spark, tmp_path
):
    placeholders = {
        "user": make_user(-1, followers_count=-1),
        "coordinates": {"coordinates": [0, 0]},
    }
    topic_posts = [make_post(n, "topic", posted=7, **placeholders) for n in (1, 2, 3)]
    avro_payload = avro.encode(F.struct(*records.FLAT_COLUMNS), schemas.FLAT_RECORD)
    topic_df = records.to_flat_records(make_posts_df(spark, topic_posts), "received_at")
    corrupt_df = make_df(spark, schemas.TOPIC_RECORDS, [(9, timestamp_at(0), b"\x01")])
    messages = [
        make_message(5, make_post(2, "second"), 8),
        make_message(4, make_post(2, "raw", **placeholders), 8),
    ]
    messages += [
        make_message(6, make_post(1), 9),
        make_message(7, as_line(make_post(3)) + "x"),
        make_message(8, "{}"),
    ]
    feeds = (
        make_posts_df(
            spark,
            [make_post(1, "archive", received=20), make_post(1, "again", received=30)],
        ),
        make_df(spark, schemas.RAW_MESSAGES, messages),
        corrupt_df.union(topic_df.select("id", "received_at", avro_payload)),
    )
    for _ in range(2):
        assert collect_rows(unification.unify_feeds(*feeds, str(tmp_path))) == [
            (
                1,
                4,
                3,
                timestamp_at(7),
                "archive",
                timestamp_at(0),
                "archive",
                "pt",
                1,
                "user_1",
                10,
                None,
                None,
            ),
            (
                2,
                3,
                2,
                timestamp_at(7),
                "raw",
                timestamp_at(0),
                "raw",
                "pt",
                -1,
                "user_-1",
                -1,
                0,
                0,
            ),
            (
                3,
                1,
                1,
                timestamp_at(7),
                "topic",
                timestamp_at(7),
                "topic",
                None,
                None,
                "user_-1",
                None,
                None,
                None,
            ),
        ]
    assert collect_rows(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(), "feed", "contents"
    ) == [
        ("raw", messages[3]["payload"].encode()),
        ("topic", b"\x01"),
    ]


def test_profile_loads_are_order_independent_and_idempotent(spark, tmp_path):
    newer_df = make_posts_df(
        spark, [make_post(2, received=10, user=make_user(1, name=None))]
    )
    late_arriving_df = make_posts_df(
        spark, [make_post(1, received=DAY, user=make_user(1, name="Old"))]
    )
    for name, batches in {
        "a": [newer_df, late_arriving_df, newer_df],
        "b": [late_arriving_df, newer_df],
    }.items():
        profiles = ProfileTable(spark, str(tmp_path / name))
        for batch_df in batches:
            profiles.load(batch_df)
        assert collect_rows(
            profiles.read(), "last_post_id", "name", "first_seen", "last_seen"
        ) == [(2, None, timestamp_at(10), timestamp_at(DAY))]


def test_publish_edits_is_idempotent(spark, tmp_path, awkward_data):
    edits_df = read_table(spark, awkward_data, "lexicon_edits")
    releases = LookupReleases(spark, str(tmp_path))
    curation.publish_edits(inputs.load_lookups(spark, awkward_data), edits_df, releases)
    first_release = releases.read(spark)
    curation.publish_edits(first_release, edits_df, releases)
    second_release = releases.read(spark)
    assert collect_rows(union_lexicons(second_release).fillna(0)) == collect_rows(
        union_lexicons(first_release).fillna(0)
    )
    invalid_edits = read_parquet_rows(
        spark, f"{releases.current_folder()}/invalid_edits", "verb"
    )
    assert ("PUT",) in invalid_edits and len(invalid_edits) < edits_df.count()


def test_incremental_rescore_matches_full_recompute(spark, tmp_path, awkward_data):
    posts_df = read_table(spark, awkward_data, "posts")
    lookups = inputs.load_lookups(spark, awkward_data)
    old_dictionary = build_dictionary(*lookups)
    new_dictionary = build_dictionary(
        *apply_edits(lookups, read_table(spark, awkward_data, "lexicon_edits"))
    )
    updated_table, expected_table = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("updated", "fresh")
    )
    curation.store_scores(posts_df, old_dictionary, updated_table)
    curation.store_scores(posts_df, new_dictionary, expected_table)
    assert collect_rows(
        curation.rescore(posts_df, old_dictionary, new_dictionary, updated_table)
    )
    assert (
        collect_rows(
            curation.rescore(posts_df, old_dictionary, new_dictionary, updated_table)
        )
        == []
    )
    assert collect_rows(updated_table.read()) == collect_rows(expected_table.read())


def test_exports_partition_messages_by_route_and_records_by_outcome(spark, tmp_path):
    messages = [
        make_message(1, make_post(1)),
        make_message(2, '{"limit":{"track":1}}'),
        make_message(3, None),
    ]
    exports.split_messages(
        make_df(spark, schemas.RAW_MESSAGES, messages), str(tmp_path / "lines")
    )
    for message_id, route in enumerate(["statuses", "notices", "other"], start=1):
        assert read_parquet_rows(
            spark, tmp_path / f"lines/route={route}", "message_id"
        ) == [(message_id,)]

    posts_df = make_posts_df(spark, [make_post(1), make_post(2, text=None)])
    for write_fn in (exports.write_flat_records, exports.write_summaries):
        assert collect_rows(
            write_fn(posts_df, str(tmp_path / write_fn.__name__)), "id"
        ) == [(1,)]
        rejected_path = tmp_path / write_fn.__name__ / "outcome=rejected"
        assert read_parquet_rows(spark, rejected_path, "id", "faults") == [(2, "text")]


def test_validate_posts_writes_invalid_rows_with_failed_rules(spark, tmp_path):
    rows = [make_post(1), *[make_post(2, " ")] * 3, make_post(2, " ", received=601)]
    exports.validate_posts(make_posts_df(spark, rows), str(tmp_path / "failing"))
    assert read_parquet_rows(
        spark, tmp_path / "failing", "received_at", "copies", "rules"
    ) == [
        (timestamp_at(0), 1, ["no_text"]),
        (timestamp_at(0), 2, ["no_text", "redelivered"]),
        (timestamp_at(601), 1, ["no_text", "late", "redelivered"]),
    ]


def test_validate_posts_writes_full_rows_for_otherwise_valid_duplicates(
    spark, tmp_path
):
    rows = [
        make_post(1, "first"),
        make_post(1, "first"),
        make_post(1, "second", received=5),
    ]
    exports.validate_posts(make_posts_df(spark, rows), str(tmp_path / "failing"))
    assert read_parquet_rows(
        spark, tmp_path / "failing", "text", "user.screen_name", "rules"
    ) == [(text, "user_1", ["redelivered"]) for text in ("first", "second")]


def test_polarity_proposals_are_written_as_lexicon_entries(spark, tmp_path):
    rows = [
        make_post(n, "bom praia dia" if n % 2 else "ruim fila dia") for n in range(24)
    ]
    dictionary = build_dictionary(*make_small_lookups(spark))
    curation.write_polarity_proposals(
        make_posts_df(spark, rows), dictionary, str(tmp_path / "new")
    )
    assert read_parquet_rows(spark, tmp_path / "new") == [
        ("dia", 0, 0),
        ("fila", 1, 0),
        ("praia", 0, 1),
    ]
