"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ba be bi co cu da de fé ga lo ma ni ño pa ri su ta ve xo zü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "É É é",
    "😀 漢字 a\xa0b",
    "a\x00b",
    "x" * 3_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "score",
    "digest",
    "count",
    "key",
    "ids",
    "kept",
    "source",
    "a.b c",
)


def generate_text(rng: Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"w{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    extra_ddl = "".join(f", `{name}` STRING" for name in CONFLICTING_COLUMNS)
    return make_df(
        spark, schema + extra_ddl, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).coalesce(3)


def write_table(data_dir: Path, name: str, schema: str, rows: Iterable[tuple]) -> None:
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")


def read_texts_by_id(data_dir: str, name: str = "documents") -> dict[int, str]:
    ids, texts, *_ = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().values()
    return dict(zip(ids, texts, strict=True))
