"""DuckDB reference queries for `postpulse.plans.live`."""

from postpulse.plans import shared_sql as sql

DEDUPLICATED_DELIVERIES = f"""
WITH {sql.DELIVERIES}
SELECT * FROM (SELECT DISTINCT id, received_at, user_id, text FROM deliveries)
QUALIFY coalesce(
    lag(received_at) OVER (PARTITION BY id ORDER BY received_at) < received_at - INTERVAL 24 HOUR,
    true)
"""

SENTIMENT_WINDOWS = f"""
WITH {sql.DELIVERIES},
timely AS (
    FROM deliveries WHERE abs(epoch_us(received_at) - epoch_us(posted_at)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1),
{sql.score_ctes("timely")}
SELECT time_bucket(INTERVAL 15 MINUTE, posted_at) - to_minutes(back) AS window_start,
    coalesce(lang, '(none)') AS lang, count(*) AS posts,
    count(*) FILTER (score > 0) AS positive_posts, count(*) FILTER (score < 0) AS negative_posts,
    avg(score) AS mean_score
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely JOIN scores USING (id)) GROUP BY ALL
"""

HOURLY_TOP_HASHTAGS = f"""
WITH {sql.MESSAGES},
uses AS (
    SELECT id, date_trunc('hour', received_at) AS hour_start,
        lower(unnest(hashtags) ->> '$.text') AS tag
    FROM statuses),
counts AS (
    SELECT hour_start, tag, count(DISTINCT id) AS posts FROM uses WHERE tag <> '' GROUP BY ALL)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY posts DESC, tag)::INT AS rank,
    tag, posts
FROM counts QUALIFY rank <= 10
"""

AUTHOR_SESSIONS = f"""
WITH {sql.DELIVERIES},
kept AS (
    FROM deliveries
    WHERE user_id IS NOT NULL
        AND received_at BETWEEN posted_at - INTERVAL 10 MINUTE AND posted_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1),
marked AS (
    SELECT *, posted_at - INTERVAL 30 MINUTE
        > lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) AS opens
    FROM kept),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY posted_at) AS run
    FROM marked)
SELECT user_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS posts,
    min(id) AS first_post_id
FROM numbered GROUP BY user_id, run
"""

AUTHOR_MOODS = f"""
WITH {sql.SCORES},
histories AS (
    SELECT user_id, count(*) AS posts, list(score::DOUBLE ORDER BY received_at, id) AS history,
        split(string_agg(if(score < 0, 'x', ' '), '' ORDER BY received_at, id), ' ') AS streaks,
        last(id ORDER BY received_at, id) AS last_post_id
    FROM firsts JOIN scores USING (id) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, posts, list_reduce(history, lambda mood, score: 0.75 * mood + 0.25 * score) AS mood,
    length(streaks[-1]) AS current_streak, length(list_max(streaks)) AS longest_streak, last_post_id
FROM histories
"""

DELETION_MATCHES = """
SELECT notice_id, status_id, p.id IS NOT NULL AS matched, p.user_id, p.lang,
    epoch_us(n.received_at) - epoch_us(p.received_at) AS lifetime_micros
FROM notices n LEFT JOIN posts p ON p.id = n.status_id
    AND epoch_us(n.received_at) - epoch_us(p.received_at) BETWEEN -600000000 AND 86400000000
WHERE kind = 'delete'
QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY p.received_at) = 1
"""
