"""Text cleaning, tokenization and annotation, plus reports on press articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.analytics import press
from postpulse.functions.text import clean
from postpulse.jobs.word_tables import annotate_table
from postpulse.models.tokens import stop_word_list, build_token_pipeline
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sources.tables import read_table

MONITORED_SUBJECTS = ("brasil", "governo", "portal")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article bodies with the collector's rules, which strip HTML accent entities."""
    clippings = read_table(spark, data_dir, "clippings", spread=True)
    return clippings.select("clipping_id", clean(F.col("body")).alias("cleaned"))


def clean_text_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article bodies, decoding HTML accent entities to keep words intact."""
    clippings = read_table(spark, data_dir, "clippings", spread=True)
    cleaned = clean(F.col("body"), decode_entities=True)
    return clippings.select("clipping_id", cleaned.alias("cleaned"))


def token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens and token counts before and after stop-word removal."""
    pipeline = build_token_pipeline(
        "text", stop_word_list(read_table(spark, data_dir, "stop_words"))
    )
    token_cols = ("words", "filtered")
    return pipeline.transform(
        read_table(spark, data_dir, "documents", spread=True)
    ).select(
        "doc_id",
        *(F.array_join(name, " ").alias(name) for name in token_cols),
        *(F.size(name).alias(f"n_{name}") for name in token_cols),
    )


def annotate_table_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate title words with lexicon scores, preserving all article columns."""
    return annotate_table(
        read_table(spark, data_dir, "clippings", spread=True),
        "title",
        inputs.prepare_lookup_files(spark, data_dir).read(spark),
        new_scratch_path(spark, "annotated"),
    )


def outlet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per outlet."""
    clippings = read_table(spark, data_dir, "clippings", spread=True)
    return press.compute_outlet_sentiment(
        clippings, inputs.dictionary(spark, data_dir, affect=True)
    )


def term_context_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the context window around each press mention of a monitored subject."""
    clippings = read_table(spark, data_dir, "clippings", spread=True)
    return press.extract_subject_contexts(
        clippings, inputs.dictionary(spark, data_dir), MONITORED_SUBJECTS
    )


def press_social_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between headline and post counts for each tracked term."""
    return press.compute_lag_correlations(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "clippings"),
        inputs.terms(spark, data_dir),
    )
