"""Feed monitoring reports: yield of the tracked terms and drift from the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.matching import (
    DEFAULT_LANGUAGE,
    author_language_is,
    match_terms,
)
from postpulse.operators.messages import parse_messages

_JSON_OBJECT_SCHEMA = "MAP<STRING, VARIANT>"
# Maps Spark and variant type names to JSON types. Any other type is treated as a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "STRUCT": "object",
}


def compute_term_yield(
    posts: DataFrame, terms: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Count the posts matching each tracked term, with zeros for unmatched terms.

    `collected_posts` counts the matches that pass the collector's author-language filter.
    `sole_posts` counts the collected posts that would be lost if the term were dropped.
    """
    deduped_posts = deduplicate_posts(
        posts, "text", "received_at", collected=author_language_is(language)
    )
    # The matches of a post are still in one partition, so this window needs no shuffle.
    is_only_match = F.count("*").over(Window.partitionBy("id")) == 1
    totals = (
        match_terms(deduped_posts, terms)
        .withColumn("sole", is_only_match)
        .groupBy("term")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("collected").alias("collected_posts"),
            F.count_if(F.col("collected") & F.col("sole")).alias("sole_posts"),
            F.max("received_at").alias("last_match_at"),
        )
    )
    return terms.join(totals, "term", "left").fillna(0)


def detect_schema_drift(raw_messages: DataFrame) -> DataFrame:
    """Report each raw post and author field by JSON type, with first and last seen timestamps.

    The parser silently skips `undeclared` fields and reads `mistyped` ones on a best-effort basis,
    so this report exposes upstream schema changes. Null values have no type and are excluded.
    """
    status_messages = parse_messages(raw_messages, post_fields=()).filter(
        F.col("kind") == "status"
    )
    posts = status_messages.select(
        "received_at", F.from_json("payload", _JSON_OBJECT_SCHEMA).alias("members")
    )
    author_fields = F.try_variant_get(
        F.col("members")["user"], "$", _JSON_OBJECT_SCHEMA
    )
    stacked_fields = F.stack(
        F.lit(2), F.lit(""), "members", F.lit("user."), author_fields
    )
    observed_fields = (
        posts.select("received_at", stacked_fields.alias("prefix", "members"))
        .select("received_at", "prefix", F.explode("members").alias("name", "value"))
        .filter(F.isnotnull("value") & ~F.is_variant_null("value"))
        .groupBy(
            F.concat("prefix", "name").alias("member"),
            _json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    declared_type = _map_literal(_get_declared_types())[F.col("member")]
    finding = (
        F.when(declared_type.isNull(), "undeclared")
        .when(declared_type != F.col("json_type"), "mistyped")
        .otherwise("expected")
    )
    return observed_fields.withColumn("finding", finding)


def _json_type(variant_col: str) -> Column:
    type_name = F.substring_index(F.schema_of_variant(variant_col), "<", 1)
    return F.coalesce(_map_literal(_JSON_TYPES)[type_name], F.lit("number"))


def _get_declared_types() -> dict[str, str]:
    post_schema = StructType.fromDDL(schemas.POSTS)
    fields = {name: post_schema[name] for name in ("id", *schemas.POST_FIELDS)}
    fields |= {f"user.{field.name}": field for field in post_schema["user"].dataType}
    return {
        field_path: _JSON_TYPES.get(field.dataType.typeName().upper(), "number")
        for field_path, field in fields.items()
    }


def _map_literal(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
