"""Test the block-wise ordering operators against plain Python loops on skewed data."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from postpulse.operators.ordering import (
    BLOCK_COLUMN,
    Timeline,
    number_rows,
    with_next_event,
)
from postpulse.operators.pairs import count_tag_pairs
from tests.builders import make_df
from tests.comparison import collect_rows


@pytest.fixture
def skewed():
    """Return skewed rows: key 5 holds about 90% of them, with non-null values only in its earliest rows."""
    rng = Random(2)
    keys = [5 if rng.random() < 0.9 else rng.randrange(10) for _ in range(400)]
    values = [
        None if key == 5 and n > 20 else rng.randrange(9) for n, key in enumerate(keys)
    ]
    return rng.sample(list(zip(keys, range(400), values, strict=True)), 400)


def test_hot_key_is_split_across_blocks(spark, skewed):
    timeline = Timeline.of(
        make_df(spark, "key INT, n INT, value INT", skewed), ["key"], ["n"]
    )
    block_sizes = Counter(collect_rows(timeline.blocks, BLOCK_COLUMN))
    assert max(block_sizes.values()) < len(skewed) * 0.35


def test_previous_values_and_running_sums_carry_across_blocks(spark, skewed):
    expected = []
    previous = {}
    running_sums = Counter()
    for key, n, value in sorted(skewed):
        running_sums[key] += n
        expected.append((key, n, value, previous.get(key), running_sums[key]))
        if value is not None:
            previous[key] = value
    timeline = (
        Timeline.of(make_df(spark, "key INT, n INT, value INT", skewed), ["key"], ["n"])
        .with_previous("previous", F.col("value"))
        .with_running_sum("total", F.col("n"))
    )
    assert (
        collect_rows(timeline.rows, "key", "n", "value", "previous", "total")
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 3, 400])
def test_row_numbers_have_no_gaps(spark, skewed, size):
    df = make_df(spark, "key INT, n INT, value INT", skewed[:size])
    numbered_df = number_rows(df, ["key", "n"], "number", start=2**40)
    assert collect_rows(numbered_df) == [
        (*row, 2**40 + n) for n, row in enumerate(sorted(skewed[:size]))
    ]


def test_next_event_matches_brute_force_search(spark):
    rng = Random(4)

    def make_timestamped_rows(count):
        keys = rng.choices([1, 1, 1, 1, 2, 3], k=count)
        return [
            (key, rng.randrange(-20, 60), serial) for serial, key in enumerate(keys)
        ]

    probes = [*make_timestamped_rows(200), (None, 0, 200)]
    events = make_timestamped_rows(30)
    schema = "key INT, at BIGINT, serial BIGINT"
    result_df = with_next_event(
        make_df(spark, schema, probes),
        make_df(spark, schema, events).withColumn("event", F.col("serial")),
        ["key"],
        within=3,
    )
    expected = [
        (
            serial,
            next(
                (
                    e
                    for k, t, e in sorted(events)
                    if k == key and 0 <= t - probe_time <= 3
                ),
                None,
            ),
        )
        for key, probe_time, serial in probes
    ]
    assert collect_rows(result_df, "serial", "event") == expected


def test_count_tag_pairs_does_not_truncate_long_tag_lists(spark):
    all_tags = [f"tag{number:03}" for number in range(150)]
    tag_sets = [(all_tags, 2), (all_tags[:3], 5), (all_tags[:1], 9)]
    expected = Counter()
    for tags, post_count in tag_sets:
        expected.update(dict.fromkeys(combinations(tags, 2), post_count))
    pairs = count_tag_pairs(
        make_df(spark, "tags ARRAY<STRING>, posts BIGINT", tag_sets)
    )
    assert collect_rows(pairs) == sorted(
        (*pair, post_count) for pair, post_count in expected.items()
    )
