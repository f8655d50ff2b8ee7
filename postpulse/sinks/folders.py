"""Read and write plain partitioned directories, compatible with any Parquet reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.files import HadoopPath


def write_new_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and read it back. Fails if `path` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_folder(df.sparkSession, path, df.schema)


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a micro-batch partitioned by `batch_id`, so a replay overwrites the earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .save(path)
    )


def read_folder(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read only the `schema` columns from Parquet. The result is empty if `path` is missing."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not HadoopPath(spark, path).exists():
        return empty_dataframe(spark, struct_type)
    return spark.read.schema(struct_type).parquet(path).to(struct_type.toNullable())


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
