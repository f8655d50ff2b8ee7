"""Values derived from the columns of a post."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.times import parse_wire_time

MISSING_LABEL = "(none)"


def posted_at() -> Column:
    """Return the post's timestamp, or null if `created_at` cannot be parsed."""
    return parse_wire_time("created_at")


def longitude() -> Column:
    return F.get("coordinates.coordinates", 0)


def latitude() -> Column:
    return F.get("coordinates.coordinates", 1)


def is_located() -> Column:
    """Check that the coordinates are in range and not (0, 0), which marks a missing location."""
    in_range = latitude().between(-90, 90) & longitude().between(-180, 180)
    return in_range & ((latitude() != 0) | (longitude() != 0))


def tags() -> Column:
    """Return the distinct, lowercased, non-empty hashtags. Accents are preserved."""
    non_empty_tags = F.filter("entities.hashtags.text", lambda tag: tag != "")
    return F.array_distinct(F.transform(non_empty_tags, lambda tag: F.lower(tag)))


def mentioned_accounts() -> Column:
    """Return the distinct mentioned accounts, excluding the author; none if the author is null."""
    author = F.col("user.id")
    return F.array_distinct(
        F.filter("entities.user_mentions.id", lambda account: account != author)
    )


def fill_missing_label(label: Column | str) -> Column:
    """Replace a null label with `MISSING_LABEL` so that it forms a visible group in reports."""
    return F.coalesce(label, F.lit(MISSING_LABEL))
