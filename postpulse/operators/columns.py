"""Helpers for adding and naming columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune `schema` to the given column names and nested `struct.field` paths."""
    pruned = StructType()
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            pruned.add(field)
        elif subpaths := [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]:
            pruned.add(field.name, prune_schema(field.dataType, subpaths))
    return pruned


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column without re-evaluating its expression in downstream filters.

    With a plain `withColumn`, Catalyst pushes a filter below the projection by inlining the
    expression once per reference. Producing the column with a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
