"""Author analytics: profiles, follower growth, automation, retention, responses and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import digest
from postpulse.functions.posts import mentioned_accounts
from postpulse.functions.text import clean
from postpulse.functions.times import DAY, MINUTE, period_index, utc_date, utc_hour
from postpulse.operators.columns import with_column_once
from postpulse.operators.deliveries import deduplicate_dated_posts
from postpulse.operators.matching import match_terms
from postpulse.operators.ordering import Timeline, with_next_event, with_run_start
from postpulse.schemas import MAX_COUNT
from postpulse.scratch import materialize


def build_profile_history(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of author profiles.

    Each row covers an author's consecutive posts with the same handle, name and location.
    """
    profile = F.struct("user.screen_name", "user.name", "user.location")
    has_author = F.isnotnull("user_id") & F.isnotnull("user")
    snapshots = deduplicate_dated_posts(
        posts, "user_id", only=has_author, profile=profile
    )
    is_new_version = ~F.col("profile").eqNullSafe(F.col("previous"))
    versioned = (
        Timeline.of(materialize(snapshots), ["user_id"], ["posted_at", "id"])
        .with_previous("previous", F.col("profile"))
        .with_running_sum("own_version", is_new_version.cast("int"))
        .rows
    )
    # Also emit each version's first post under the previous version, to supply its `valid_to`.
    post_version = F.col("own_version").cast("int")
    versions = F.when(
        is_new_version & (post_version > 1), F.array(post_version, post_version - 1)
    ).otherwise(F.array(post_version))
    in_version = F.col("version") == post_version
    return (
        versioned.withColumn("version", F.explode(versions))
        .groupBy("user_id", "version")
        .agg(
            F.max(F.when(in_version, F.col("profile"))).alias("profile"),
            F.min("posted_at").alias("valid_from"),
            F.max(F.when(~in_version, F.col("posted_at"))).alias("valid_to"),
            F.count_if(in_version).alias("posts"),
        )
        .select("user_id", "version", "profile.*", "valid_from", "valid_to", "posts")
    )


def compute_follower_growth(posts: DataFrame) -> DataFrame:
    """Return each author's end-of-day follower count, forward-filled over days with no posts."""
    followers = F.col("followers")
    snapshots = deduplicate_dated_posts(
        posts, "user_id", followers=F.col("user.followers_count")
    ).filter(F.isnotnull("user_id") & followers.between(0, MAX_COUNT))
    daily = snapshots.groupBy("user_id", utc_date("posted_at").alias("seen_on")).agg(
        F.max_by(followers, F.struct("posted_at", "id")).alias("followers")
    )
    daily_window = Window.partitionBy("user_id").orderBy("seen_on")
    intervals = daily.withColumns(
        {
            "days": F.coalesce(
                F.date_diff(F.lead("seen_on").over(daily_window), "seen_on"), F.lit(1)
            ),
            "change": followers - F.lag(followers).over(daily_window),
        }
    )
    is_observed = F.col("days_since") == 0
    days_since = F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    return intervals.withColumn("days_since", days_since).select(
        "user_id",
        F.date_add("seen_on", "days_since").alias("dt"),
        followers,
        is_observed.alias("observed"),
        F.when(is_observed, F.col("change")).otherwise(0).alias("gain"),
    )


def detect_coordinated_bursts(
    posts: DataFrame,
    gap_seconds: int = 10 * MINUTE,
    min_authors: int = 3,
    min_length: int = 20,
) -> DataFrame:
    """Find bursts of the same message from several accounts, with no gap over `gap_seconds`.

    Messages are compared on cleaned text with URLs removed, because campaigns vary their links.
    Reposts are excluded.
    """
    text_without_urls = F.regexp_replace(clean(F.col("text")), "https?://[^ ]*", "")
    authored_posts = deduplicate_dated_posts(posts, "user_id", "text").dropna()
    messages = materialize(
        with_column_once(
            authored_posts,
            "message",
            F.trim(F.regexp_replace(text_without_urls, " {2,}", " ")),
        )
        .filter(
            (F.length("message") >= min_length) & ~F.col("message").startswith("rt @")
        )
        .withColumn("digest", digest(F.col("message")))
        .withColumn("slot", period_index("posted_at", gap_seconds))
        .drop("text")
    )
    time_buckets = messages.groupBy("digest", "slot").agg(
        F.min("posted_at").alias("started_at"),
        F.max("posted_at").alias("ended_at"),
        F.count("*").alias("posts"),
    )
    # Few bursts have enough posts to qualify, so this side of the join is small.
    candidate_bursts = materialize(
        with_run_start(time_buckets, ["digest"], gap_seconds)
        .withColumn(
            "posts", F.sum("posts").over(Window.partitionBy("digest", "run_start"))
        )
        .filter(F.col("posts") >= min_authors)
        .select("digest", "slot", "run_start")
    )
    return (
        messages.join(candidate_bursts, ["digest", "slot"])
        .groupBy("message", F.col("run_start").alias("started_at"))
        .agg(
            F.min("id").alias("first_post_id"),
            F.max("posted_at").alias("ended_at"),
            F.count("*").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
        )
        .filter(F.col("authors") >= min_authors)
        .select(
            "first_post_id", "message", "started_at", "ended_at", "posts", "authors"
        )
    )


def compute_repost_reach(posts: DataFrame) -> DataFrame:
    """Compute the repost count, reposter count, audience and time range for each reposted post.

    A repost has the form `RT @handle: text` and is attributed to the earliest post with that
    handle and text. Both sides are aggregated to one row per message before the join, so viral
    posts do not cause join skew.
    """
    text = F.col("text")
    followers = F.col("user.followers_count")
    repost_prefix = "RT @"
    deduped_posts = deduplicate_dated_posts(
        posts,
        "user_id",
        followers=F.when(followers.between(0, MAX_COUNT), followers),
        says=digest(F.concat("user.screen_name", F.lit(": "), text)),
        quotes=F.when(
            text.startswith(repost_prefix),
            digest(F.substr(text, F.lit(len(repost_prefix) + 1))),
        ),
    )
    originals = deduped_posts.groupBy(F.col("says").alias("message")).agg(
        F.min(F.struct("posted_at", "id", "user_id")).alias("first")
    )
    per_reposter = (
        deduped_posts.filter(F.isnotnull("quotes") & F.isnotnull("user_id"))
        .groupBy(F.col("quotes").alias("message"), "user_id")
        .agg(
            F.count("*").alias("reposts"),
            F.max("followers").alias("followers"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
    )
    reach = per_reposter.groupBy("message").agg(
        F.sum("reposts").alias("reposts"),
        F.count("*").alias("reposters"),
        F.zeroifnull(F.sum("followers")).alias("audience"),
        F.min("first_at").alias("first_repost_at"),
        F.max("last_at").alias("last_repost_at"),
    )
    return originals.join(reach, "message").select(
        "first.id", "first.user_id", "first.posted_at", *reach.drop("message").columns
    )


def compute_automation_signals(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute bot detection features for authors with at least `min_posts` posts.

    These are the median gap between posts, regularity, active hours, distinct texts and link share.
    """
    text = F.col("text")
    activity = materialize(
        deduplicate_dated_posts(
            posts,
            "user_id",
            text_digest=digest(text),
            has_link=text.contains("http://") | text.contains("https://"),
        ).filter(F.isnotnull("user_id"))
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour("posted_at"))
    author_stats = activity.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
        F.count_distinct("text_digest").alias("distinct_texts"),
        (F.count_if("has_link") / F.count("*")).alias("link_share"),
    )
    return (
        author_stats.filter(F.col("posts") >= min_posts)
        .join(
            _compute_gap_stats(activity.select("user_id", "posted_at", "id")),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "posts",
            "median_gap",
            "regularity",
            "active_hours",
            "distinct_texts",
            "link_share",
        )
    )


def compute_cohort_retention(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute daily author retention per term, with cohorts defined by date of first use."""
    authored_posts = deduplicate_dated_posts(posts, "user_id", "text").filter(
        F.isnotnull("user_id")
    )
    texts = authored_posts.select("user_id", utc_date("posted_at").alias("dt"), "text")
    active_days = match_terms(texts, terms).distinct()
    cohort_date = F.min("dt").over(Window.partitionBy("term", "user_id"))
    cohorts = (
        active_days.withColumn("cohort_date", cohort_date)
        .groupBy(
            "term", "cohort_date", F.date_diff("dt", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_authors"))
    )
    # The whole cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("active_authors").over(
        Window.partitionBy("term", "cohort_date")
    )
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_authors") / cohort_size}
    )


def compute_response_times(posts: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Match each mention to the first later post in which that account mentions the author back."""
    mentions = materialize(
        deduplicate_dated_posts(
            posts, author=F.col("user.id"), mentioned=mentioned_accounts()
        ).select(
            "id",
            "author",
            F.explode("mentioned").alias("account_id"),
            F.unix_seconds("posted_at").alias("second"),
        )
    )
    post_id = F.col("id").alias("serial")
    epoch_seconds = F.col("second")
    # Timestamps have one-second precision, so adding a second matches only strictly later posts.
    requests = mentions.select(
        "author", "account_id", (epoch_seconds + 1).alias("at"), post_id, epoch_seconds
    )
    responses = mentions.select(
        F.col("account_id").alias("author"),
        F.col("author").alias("account_id"),
        epoch_seconds.alias("at"),
        post_id,
        F.struct("id", epoch_seconds).alias("event"),
    )
    return with_next_event(
        requests, responses, ["author", "account_id"], within_seconds - 1
    ).select(
        F.col("serial").alias("id"),
        "account_id",
        F.col("event.id").alias("response_id"),
        (F.col("event.second") - epoch_seconds).alias("response_seconds"),
    )


def _compute_gap_stats(activity: DataFrame) -> DataFrame:
    """Compute each author's exact median gap between posts and the share of the most common gap.

    Both come from a histogram of gaps. An author's gaps sum to at most the time range covered,
    so a year has fewer than 8,000 distinct gap lengths, regardless of the number of posts.
    """
    epoch_seconds = F.unix_seconds("posted_at")
    timeline = Timeline.of(activity, ["user_id"], ["posted_at", "id"])
    histogram = (
        timeline.with_previous("previous", epoch_seconds)
        .rows.filter(F.isnotnull("previous"))
        .groupBy("user_id", (epoch_seconds - F.col("previous")).alias("gap"))
        .count()
    )
    author_window = Window.partitionBy("user_id")
    # Twice the cumulative count minus the total count becomes non-negative at the median.
    median_offset = 2 * F.sum("count").over(author_window.orderBy("gap")) - F.sum(
        "count"
    ).over(author_window)
    lower_median = F.min(F.when(F.col("balance") >= 0, F.col("gap")))
    upper_median = F.min(F.when(F.col("balance") > 0, F.col("gap")))
    return (
        histogram.withColumn("balance", median_offset)
        .groupBy("user_id")
        .agg(
            ((lower_median + upper_median) / 2).alias("median_gap"),
            (F.max("count") / F.sum("count")).alias("regularity"),
        )
    )
