"""Arithmetic on counts and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow or lose precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(17, 0)")


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sentiment_label(score: Column) -> Column:
    """Label a score `positive`, `neutral` or `negative` according to its sign."""
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
