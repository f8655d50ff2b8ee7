"""One-off jobs that split or reshape their input into a new output folder.

These jobs never overwrite existing data. Each returns its main output, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.quality import find_invalid_deliveries, build_validation_report
from postpulse.operators import records
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.matching import route_posts
from postpulse.operators.messages import NOTICE_KINDS, parse_messages
from postpulse.sinks.folders import write_new_folder


def split_messages(raw_messages: DataFrame, output: str) -> DataFrame:
    """Partition raw lines into `route=statuses`, `route=notices` and `route=other` in one pass."""
    kind = F.col("kind")
    route = F.when(kind == "status", "statuses").when(
        kind.isin(*NOTICE_KINDS), "notices"
    )
    post_id = F.when(kind == "status", F.col("message.id"))
    parsed = parse_messages(raw_messages, post_fields=())
    routed = parsed.withColumns({"post_id": post_id, "route": route.otherwise("other")})
    return write_new_folder(routed.drop("message"), output, ["route"])


def write_flat_records(posts: DataFrame, output: str) -> DataFrame:
    """Flatten posts into `outcome=accepted` and `outcome=rejected`; returns the accepted."""
    return _write_by_outcome(records.to_flat_records(posts), output)


def write_summaries(posts: DataFrame, output: str) -> DataFrame:
    """Summarize posts into `outcome=accepted` and `outcome=rejected`; returns the accepted."""
    return _write_by_outcome(records.to_summary_records(posts), output)


def write_flat_json(posts: DataFrame, output: str) -> DataFrame:
    """Write the valid flat records as UTF-8 JSON Lines."""
    records.filter_valid_records(records.to_flat_records(posts)).select(
        records.to_flat_json()
    ).write.text(output)
    lines = posts.sparkSession.read.text(output, lineSep="\n").toDF("json_line")
    # The id is the first field, so there is no need to parse the full JSON object.
    post_id = F.regexp_extract("json_line", r'^\{"id":(-?\d+)', 1).cast("bigint")
    return lines.select(post_id.alias("id"), "json_line")


def write_routed_posts(
    posts: DataFrame, subscriptions: DataFrame, output: str
) -> DataFrame:
    """Write the posts matching each subscription, partitioned by destination topic."""
    deduplicated = deduplicate_posts(posts, "text", "lang", author_id=F.col("user.id"))
    # Keep the topic in the data files too: partition paths cannot distinguish empty from null.
    routed = route_posts(deduplicated, subscriptions).withColumn(
        "destination", F.col("topic")
    )
    rebalanced = routed.hint("rebalance", "destination")
    return write_new_folder(rebalanced, output, ["destination"]).drop("destination")


def validate_posts(posts: DataFrame, output: str) -> DataFrame:
    """Write the deliveries that fail a data quality check, and return daily counts per rule."""
    return build_validation_report(
        posts, write_new_folder(find_invalid_deliveries(posts), output)
    )


def _write_by_outcome(validated: DataFrame, output: str) -> DataFrame:
    outcome = F.when(F.col("faults") == "", "accepted").otherwise("rejected")
    written = write_new_folder(
        validated.withColumn("outcome", outcome), output, ["outcome"]
    )
    return written.filter(F.col("outcome") == "accepted").drop("faults", "outcome")
