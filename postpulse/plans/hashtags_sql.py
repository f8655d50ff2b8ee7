"""DuckDB reference queries for `postpulse.plans.hashtags`."""

from postpulse.plans import shared_sql as sql

TRENDING = f"""
WITH {sql.DEDUPLICATED_POSTS},
hourly AS (
    SELECT tag, hour_start, count(DISTINCT user_id) AS authors
    FROM dated JOIN tags USING (id) GROUP BY ALL),
compared AS (
    SELECT *, coalesce(sum(authors) OVER (
        PARTITION BY tag ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS earlier
    FROM hourly)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY authors / (earlier + 24) DESC, tag)::INT AS rank,
    tag, authors, earlier / 24 AS baseline, authors / (baseline + 1) AS surge
FROM compared WHERE authors >= 3 QUALIFY rank <= 10
"""

PAIRS = f"""
WITH {sql.DEDUPLICATED_POSTS},
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.total AS posts_a, b.total AS posts_b,
    count(*) / (a.total + b.total - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT id) FROM tags) / (a.total * b.total) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total HAVING count(*) >= 3
"""

KEYWORDS = f"""
WITH {sql.SCORES},
common AS (FROM tags QUALIFY count(*) OVER (PARTITION BY tag) >= 5),
together AS (
    SELECT tag, palavra, count(DISTINCT id) AS posts
    FROM common JOIN word_rows USING (id) GROUP BY ALL),
weighed AS (
    SELECT *, posts * ln(
        (SELECT count(DISTINCT tag) + 1 FROM common) / count(*) OVER (PARTITION BY palavra)
    ) AS weight
    FROM together)
SELECT tag,
    row_number() OVER (PARTITION BY tag ORDER BY round(weight, 6) DESC, palavra)::INT AS rank,
    palavra, posts, weight
FROM weighed QUALIFY rank <= 10
"""

LIFECYCLES = f"""
WITH {sql.DEDUPLICATED_POSTS},
uses AS (FROM dated JOIN tags USING (id)),
hourly AS (
    SELECT tag, hour_start, count(*) AS n,
        hour_start - to_hours(row_number() OVER (PARTITION BY tag ORDER BY hour_start)) AS run
    FROM uses GROUP BY tag, hour_start),
peaks AS (
    SELECT tag, first(hour_start ORDER BY n DESC, hour_start) AS peak_hour, max(n) AS peak_posts,
        max(run_hours)::INT AS longest_run_hours
    FROM (SELECT *, count(*) OVER (PARTITION BY tag, run) AS run_hours FROM hourly) GROUP BY tag)
SELECT * FROM (
    SELECT tag, count(*) AS posts, min(posted_at) AS first_at, max(posted_at) AS last_at,
        first(user_id ORDER BY posted_at, id) AS first_user_id,
        list(posted_at ORDER BY posted_at)[(count(*) + 1) // 2] AS half_at
    FROM uses GROUP BY tag
) JOIN peaks USING (tag)
"""
