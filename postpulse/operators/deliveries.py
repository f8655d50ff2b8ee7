"""Deduplicate posts that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import posted_at


def deduplicate_posts(
    posts: DataFrame, *columns: str, only: Column | None = None, **derived: Column
) -> DataFrame:
    """Return the earliest-received row per `id`, with the selected and derived columns.

    Only those columns are read and shuffled, and duplicates are partially aggregated before the
    shuffle. The result is partitioned by `id`, so exploding a post and regrouping it needs no
    further shuffle.

    A post is dropped if its earliest row fails the `only` predicate. Filtering first would let a
    later duplicate be selected instead, so failing rows are shuffled too, with their values nulled.
    """
    row = F.struct(*columns, *(value.alias(name) for name, value in derived.items()))
    return (
        posts.select(
            "id",
            "received_at",
            (row if only is None else F.when(only, row)).alias("row"),
        )
        .groupBy("id")
        .agg(F.min_by("row", "received_at").alias("row"))
        .filter(F.isnotnull("row"))
        .select("id", "row.*")
    )


def deduplicate_dated_posts(
    posts: DataFrame, *columns: str, only: Column | None = None, **derived: Column
) -> DataFrame:
    """Deduplicate posts and add `posted_at`, dropping those without a parseable timestamp."""
    deduplicated = deduplicate_posts(
        posts, *columns, only=only, posted_at=posted_at(), **derived
    )
    return deduplicated.filter(F.isnotnull("posted_at"))
