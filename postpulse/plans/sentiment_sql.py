"""DuckDB reference queries for `postpulse.plans.sentiment`."""

from postpulse.analytics.sentiment import NEGATORS
from postpulse.plans import shared_sql as sql

POST_SCORES = f"""
WITH {sql.SCORES}
SELECT * FROM (SELECT id, user_id FROM firsts) JOIN scores USING (id)
"""

NEGATION_AWARE_SCORES = f"""
WITH {sql.SCORES},
negators AS (
    SELECT id, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (SELECT id, {sql.extract_words(sql.clean_text("text"))} AS list FROM firsts)),
negated AS (
    SELECT id, count(*) AS n, sum(worth) AS total FROM word_rows w
    WHERE worth <> 0 AND EXISTS (
        FROM negators n
        WHERE n.id = w.id AND token IN {NEGATORS} AND w.place - n.place IN (1, 2, 3))
    GROUP BY id)
SELECT id, score AS plain_score, coalesce(n, 0) AS negated_words,
    (score - 2 * coalesce(total, 0))::BIGINT AS adjusted_score
FROM scores LEFT JOIN negated USING (id)
"""

SENTIMENT_BY_PERIOD = f"""
WITH {sql.SCORES}
SELECT level, period, count(*) AS posts, count(DISTINCT user_id) AS authors,
    count(*) FILTER (score > 0) AS positive_posts, count(*) FILTER (score < 0) AS negative_posts,
    avg(score) AS mean_score, avg(valence) AS mean_valence
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS level,
        unnest([strftime(posted_at, '%Y-%m-%d %H'), dt::VARCHAR, 'all']) AS period
    FROM dated JOIN scores USING (id))
GROUP BY ALL
"""

SENTIMENT_BY_TERM_AND_DAY = f"""
WITH {sql.SCORES}, {sql.TERM_MATCHES},
matched AS (FROM dated JOIN scores USING (id) JOIN term_matches USING (id)),
tracked AS (SELECT dt, count(DISTINCT id) AS total FROM matched GROUP BY dt),
daily AS (
    SELECT term, dt, count(*) AS posts, count(DISTINCT user_id) AS authors,
        count(*) / max(total) AS share_of_voice, count(*) FILTER (score < 0) AS negative_posts,
        avg(score) AS mean_score
    FROM matched JOIN tracked USING (dt) GROUP BY term, dt)
SELECT today.*, today.posts - coalesce(yesterday.posts, 0) AS posts_change
FROM daily today
LEFT JOIN daily yesterday ON yesterday.term = today.term AND yesterday.dt = today.dt - 1
"""

SHIFT_ALERTS = f"""
WITH {sql.SCORES}, {sql.TERM_MATCHES},
hourly AS (
    SELECT term, hour_start, count(*) AS n, count(*) FILTER (score < 0) AS negative
    FROM dated JOIN scores USING (id) JOIN term_matches USING (id) GROUP BY ALL)
SELECT h.term, h.hour_start, h.n AS posts, h.negative / h.n AS negative_share,
    sum(b.n)::BIGINT AS base_posts, sum(b.negative) / sum(b.n) AS base_share
FROM hourly h JOIN hourly b ON b.term = h.term
    AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.term, h.hour_start, h.n, h.negative
HAVING h.n >= 5 AND sum(b.n) >= 10
    AND 4 * (h.negative * sum(b.n) - sum(b.negative) * h.n) >= h.n * sum(b.n)
"""

SENTIMENT_BY_HASHTAG = f"""
WITH {sql.SCORES}
SELECT tag, count(*) AS posts, count(*) FILTER (score > 0) AS positive_posts,
    count(*) FILTER (score < 0) AS negative_posts, avg(score) AS mean_score,
    sum(score * weight) / nullif(sum(weight), 0) AS weighted_score,
    2 * least(positive_posts, negative_posts) / nullif(positive_posts + negative_posts, 0)
        AS division
FROM (SELECT id, greatest("user".followers_count, 0)::HUGEINT AS weight FROM firsts)
JOIN scores USING (id) JOIN tags USING (id) GROUP BY tag
"""

SENTIMENT_BY_ACCOUNT = f"""
WITH {sql.SCORES},
written AS (
    SELECT author AS account_id, count(*) AS n, avg(score) AS mean
    FROM firsts JOIN scores USING (id) WHERE author IS NOT NULL GROUP BY ALL),
mentioned AS (
    SELECT account_id, count(*) AS n, avg(score) AS mean,
        count(DISTINCT author) FILTER (score < 0) AS critics
    FROM mentions JOIN scores USING (id) GROUP BY ALL)
SELECT account_id, coalesce(w.n, 0) AS written_posts, w.mean AS written_score,
    coalesce(m.n, 0) AS mention_posts, m.mean AS mention_score, coalesce(critics, 0) AS critics
FROM written w FULL JOIN mentioned m USING (account_id)
"""

SENTIMENT_BY_GRID_CELL = f"""
WITH {sql.SCORES},
located AS (
    SELECT user_id, score, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
    FROM firsts JOIN scores USING (id)),
cells AS (
    SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, count(*) AS posts,
        count(DISTINCT user_id) AS authors, avg(score) AS mean_score, sum(score) AS total
    FROM located WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) GROUP BY ALL)
SELECT c.* EXCLUDE (total), sum(n.posts)::BIGINT AS area_posts,
    sum(n.total) / sum(n.posts) AS area_score
FROM cells c
JOIN cells n ON abs(n.cell_lat - c.cell_lat) <= 1 AND abs(n.cell_lon - c.cell_lon) <= 1
GROUP BY ALL
"""

AFFECT_BY_LOCAL_HOUR = f"""
WITH {sql.SCORES}
SELECT hour(posted_at + to_seconds("user".utc_offset))::INT AS local_hour, count(*) AS rated_words,
    avg(valence) AS valence, avg(arousal) AS arousal,
    count(*) FILTER (valence >= 5 AND arousal >= 5) AS excited,
    count(*) FILTER (valence >= 5 AND arousal < 5) AS calm,
    count(*) FILTER (valence < 5 AND arousal >= 5) AS angry,
    count(*) FILTER (valence < 5 AND arousal < 5) AS sad
FROM dated JOIN word_rows USING (id)
WHERE "user".utc_offset IS NOT NULL AND valence IS NOT NULL AND arousal IS NOT NULL GROUP BY ALL
"""
