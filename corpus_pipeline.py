"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents`, `labels` and `benchmark`. Each stage takes `(spark, docs, sf_dir)`
and processes the full output of the previous stage. Its result is materialized as Parquet in the
shared directory, so losing an executor only requires recomputing the current stage.

The four filter stages return whole rows and preserve the input schema, regardless of column names.
Null text is treated as an empty string, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import queries
from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.exact_dedup import drop_exact_duplicates
from postpulse.llm.near_dedup import drop_near_duplicates
from postpulse.llm.pieces import encode_pieces
from postpulse.llm.quality import drop_low_quality
from postpulse.scratch import Scratch, materialize
from postpulse.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Each row is scored on its own text."""
    return drop_low_quality(
        docs, queries.train_quality_classifier(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% similarity of five-word shingles. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for an id if any of its texts contains a benchmark item."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `ids`, `n_tokens` and `round_trip`.

    Existing columns with those names are overwritten.
    """
    model_path = queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    return encode_pieces(docs, model_path, keep=docs.drop("text").columns, verify=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the documents that pass every filter, with their token ids."""
    docs = queries.table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.supersede(docs, stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
