"""Tests for large-table join optimizations: skew handling, Bloom filters and predicate pushdown."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators.joins import (
    build_key_filter,
    join_evenly,
    look_up,
    split_by_bloom_filter,
)
from tests.builders import make_df
from tests.comparison import collect_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, how):
    skewed_df = make_df(spark, "n INT, key INT", enumerate([7] * 300 + [1, 2, None]))
    lookup_df = make_df(
        spark, "key INT, name STRING", [(7, "a"), (7, "b"), (1, "c"), (None, "d")]
    )
    joined_df = join_evenly(
        skewed_df, lookup_df, ["key"], how, broadcast_rows=0, rows_per_shard=20
    )
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["filtered", "broadcast"])
def test_lookup_is_null_safe_and_preserves_all_rows(spark, broadcast_rows):
    keys = [(7, "a"), (7, "a"), (7, "b"), (None, "a"), (None, None), (-1, "")]
    df = make_df(
        spark, "n INT, key INT, part STRING", [(n, *key) for n, key in enumerate(keys)]
    )
    names = {(7, "a"): "x", (None, None): "y", (8, "a"): "z"}
    lookup_df = make_df(
        spark, "key BIGINT, part STRING, name STRING", [(*k, names[k]) for k in names]
    )
    joined_df = look_up(df, lookup_df, ["key", "part"], broadcast_rows)
    assert collect_rows(joined_df) == [
        (n, *key, names.get(key)) for n, key in enumerate(keys)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), 20_000
    )
    assert candidates_df.filter("id % 10 = 0").count() == 20_000
    assert candidates_df.count() == 200_000 - unmatched_df.count() < 20_000 + 400


def test_large_lookup_applies_bloom_filter_before_shuffle(spark, capsys):
    df = spark.range(1_000).withColumn("text", F.hex("id"))
    lookup_df = spark.range(0, 1_000, 10).withColumn("listed", F.lit(True))
    look_up(df, lookup_df, ["id"], broadcast_rows=0).filter("listed").explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("ShuffledHashJoin") < plan.index("BroadcastHashJoin")
        and "Union" not in plan
    )


def test_key_filter_pushes_down_separate_range_for_outlier_key(spark, tmp_path, capsys):
    spark.range(100_000).write.parquet(str(tmp_path / "ids"))
    expected_ids = [3, *range(99_000, 99_100)]
    batch_df = make_df(spark, "id BIGINT", zip([*expected_ids, 3, None]))
    filtered_df = build_key_filter(batch_df, "id")(
        spark.read.parquet(str(tmp_path / "ids"))
    )
    assert collect_rows(filtered_df) == list(zip(expected_ids))
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(id,3)" in plan and "GreaterThanOrEqual(id,99000)" in plan
    assert "hashpartitioning" not in plan


def test_key_filter_handles_bigint_bounds_and_empty_key_set(spark):
    ids_df = make_df(
        spark, "id BIGINT", zip([-(2**63), 2**63 - 1, *(n**9 for n in range(100))])
    )
    assert collect_rows(build_key_filter(ids_df, "id")(ids_df)) == collect_rows(ids_df)
    assert (
        collect_rows(build_key_filter(ids_df.filter(F.lit(False)), "id")(ids_df)) == []
    )
