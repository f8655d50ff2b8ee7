"""Filter a corpus by a list of ids without shuffling the unmatched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.columns import quoted
from postpulse.operators.joins import look_up


def with_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in `ids` (a null-safe semi join).

    `ids` must be a materialized, single-column DataFrame with no duplicates.
    """
    return _flag_matching_ids(rows, id_column, ids).filter("listed").select("row.*")


def without_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows excluded by `with_ids` (a null-safe anti join)."""
    return (
        _flag_matching_ids(rows, id_column, ids)
        .filter("listed IS NULL")
        .select("row.*")
    )


def _flag_matching_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    packed = rows.select(
        F.col(quoted(id_column)).alias("id"), F.struct("*").alias("row")
    )
    return look_up(packed, ids.toDF("id").withColumn("listed", F.lit(True)), ["id"])
