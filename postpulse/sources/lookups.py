"""Curated lookup files: tracked terms, stop words, and the polarity and affect lexicons."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.files import CommitLog, HadoopPath
from postpulse.operators.matching import split_terms
from postpulse.operators.words import Lookups

MAX_CONFIGURED_TERMS = 100_000


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct terms from a comma-separated file. Line breaks are not delimiters."""
    content = spark.read.text(path, wholetext=True)
    return split_terms(content, F.regexp_replace("value", r"[\r\n]", ""))


def read_term_list(spark: SparkSession, path: str) -> list[str]:
    """Collect a comma-separated file's terms into a sorted list for streaming job configuration."""
    rows = read_terms(spark, path).take(MAX_CONFIGURED_TERMS + 1)
    if len(rows) > MAX_CONFIGURED_TERMS:
        raise ValueError(
            f"{path} has over {MAX_CONFIGURED_TERMS} terms; join it with match_terms."
        )
    return sorted(row.term for row in rows)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one stop word per line into a `word` column."""
    return spark.read.text(path).toDF("word")


def read_lexicon(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read a Parquet lexicon, taking the score types from the file schema.

    If `view` is given, also register the lexicon as a temporary view for SQL queries.
    """
    lexicon = spark.read.parquet(path)
    if view:
        lexicon.createOrReplaceTempView(view)
    return lexicon


@dataclass(frozen=True)
class LookupFiles:
    """Paths to the stop word list (text) and the two lexicons (Parquet)."""

    stop_words: str
    polarity: str
    affect: str

    @classmethod
    def inside(cls, folder: str) -> LookupFiles:
        return cls(f"{folder}/stop_words", f"{folder}/polarity", f"{folder}/affect")

    def write(self, lookups: Lookups) -> None:
        """Write the lookup tables to these paths, which must not already exist."""
        lookups.stop_words.write.text(self.stop_words)
        lookups.polarity.write.parquet(self.polarity)
        lookups.affect.write.parquet(self.affect)

    def read(self, spark: SparkSession) -> Lookups:
        """Read the lookup tables. Nothing is cached, so each call sees the latest edits."""
        return Lookups(
            read_stop_words(spark, self.stop_words),
            read_lexicon(spark, self.polarity),
            read_lexicon(spark, self.affect),
        )


class LookupReleases:
    """Versioned releases of the three lookup tables. Readers always get a consistent snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._journal = CommitLog(HadoopPath(spark, folder) / "_releases")

    def current_folder(self) -> str:
        version = self._journal.newest()
        if not version:
            raise FileNotFoundError(f"No lists have been released at {self._folder}.")
        return f"{self._folder}/{self._journal.read(version)}"

    def read(self, spark: SparkSession) -> Lookups:
        release_dir = self.current_folder()
        return Lookups(
            *(spark.read.parquet(f"{release_dir}/{name}") for name in Lookups._fields)
        )

    def publish(self, lookups: Lookups, **extra_tables: DataFrame) -> None:
        """Write the lookups and any extra named tables to a new folder, then commit the release."""
        version = self._journal.newest() + 1
        release_name = f"release-{version}-{uuid.uuid4().hex}"
        for table_name, df in {**lookups._asdict(), **extra_tables}.items():
            df.write.parquet(f"{self._folder}/{release_name}/{table_name}")
        self._journal.write(version, release_name)
