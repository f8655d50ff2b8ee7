"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Writing an intermediate result out does three things. It is computed once, and survives the loss
of any executor. Its lineage is cut, so loops keep short plans. And Spark learns its true size: a
join broadcasts it only if it is small, and otherwise shuffles both sides afresh, which is the
plan shape in which adaptive execution can split a hot key over many tasks.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from postpulse.files import ManagedDirectory


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the scratch root."""
    return str(ManagedDirectory(spark, get_scratch_root(spark), f"postpulse-{purpose}"))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like `new_scratch_path` and delete the directory on context exit."""
    folder = ManagedDirectory(spark, get_scratch_root(spark), f"postpulse-{purpose}")
    try:
        yield str(folder)
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back. The files are kept until the process exits."""
    folder = ManagedDirectory(
        rows.sparkSession, get_scratch_root(rows.sparkSession), "postpulse-table"
    )
    atexit.register(_remove_if_reachable, folder)
    return _write_and_read(rows, str(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes and unpersist it on context exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """Context manager that deletes a loop's or micro-batch's intermediate tables on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedDirectory] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            _, folder = self._folders.popitem()
            folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to an intermediate table and read it back."""
        spark = rows.sparkSession
        folder = ManagedDirectory(spark, get_scratch_root(spark), "postpulse-step")
        try:
            materialized_df = _write_and_read(rows, str(folder))
        except Exception:
            folder.remove()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def supersede(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the files of `previous_df` if this instance owns them."""
        materialized_df = self.materialize(rows)
        if previous_df in self._folders:
            self._folders.pop(previous_df).remove()
        return materialized_df


def _remove_if_reachable(folder: ManagedDirectory) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
