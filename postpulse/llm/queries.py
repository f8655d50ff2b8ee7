"""Queries that run the corpus operators on a directory of tables. Each takes `(spark, data_dir)`.

The directory contains `documents` (`doc_id`, `text`), `labels` (`doc_id`, `quality`), `benchmark`
(`item_id`, `text`) and `pages` (`page_id`, `url`), each as `<name>.parquet`. Tokenizer files are
read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.attention import AttentionNetwork
from postpulse.llm.decontamination import find_benchmark_items
from postpulse.llm.exact_dedup import mark_exact_duplicates
from postpulse.llm.licenses import scan_licenses
from postpulse.llm.lm_scoring import context_tree_scores, unigram_scores
from postpulse.llm.near_dedup import mark_near_duplicates
from postpulse.llm.pieces import encode_pieces
from postpulse.llm.quality import fit_quality_model, score_quality
from postpulse.llm.secret_rules import GENERIC_RULES
from postpulse.llm.secret_scan import scan_history
from postpulse.llm.token_counts import SENTENCE_END, count_tokens
from postpulse.llm.url_filter import ALLOW, BLOCK, classify_urls
from postpulse.scratch import new_scratch_path
from postpulse.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"

# The crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-tree and unigram models, holding out 10% from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_first_fold(10)
    unigram_df = unigram_scores(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    context_tree_df = context_tree_scores(docs, ~held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    return unigram_df.join(context_tree_df, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score"),
        *("score", "n_bytes", "bits_per_byte"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and match position."""
    return find_benchmark_items(
        _read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it mentions by name or whose notice it contains."""
    mention_labels = F.col("mentions.label")
    positions = F.col("mentions.start_word")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        _format_labels(mention_labels).alias("base_labels"),
        _format_labels(F.concat(mention_labels, "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        F.size("matches").cast("long").alias("n_block_matches"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 80% of the labels."""
    model = train_quality_classifier(table(spark, data_dir, "documents"), data_dir)
    return score_quality(
        _read_documents(spark, data_dir), model, keep=["doc_id"]
    ).select(
        "doc_id",
        _in_first_fold(5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        *("n_passages", "top_passage", "top_attention"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan every document for secrets. A persistent `ledger` directory makes scans incremental."""
    ledger = ledger or new_scratch_path(spark, "ledger")
    scanned = scan_history(_read_documents(spark, data_dir), ledger, ["doc_id"])
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, and check that they decode to its text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, keep=["doc_id"], verify=True
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case, and identify the document to keep per group."""
    return mark_exact_duplicates(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return mark_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence, for choosing chunk boundaries."""
    ranks_path = get_tokenizer_path(RANK_FILE, tokenizer_dir)
    return count_tokens(
        _read_documents(spark, data_dir), ranks_path, SENTENCE_END, keep=["doc_id"]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page according to the crawl policy, matching hosts as written."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return classify_urls(table(spark, data_dir, "pages"), rules, bare_hosts=False)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> AttentionNetwork:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_in_first_fold(5)))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _in_first_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
