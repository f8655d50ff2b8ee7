"""Helpers that keep column expressions cheap to plan and evaluate."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build an array from a single literal; `lit` would make a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def digest(text: Column) -> Column:
    """Return a SHA-256 hash to shuffle instead of the full text when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def append_null(values: Column) -> Column:
    """Append a null sentinel to an array. After exploding, its count is the number of arrays."""
    return F.array_append(F.coalesce(values, F.array()), None)
