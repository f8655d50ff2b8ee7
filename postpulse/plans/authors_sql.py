"""DuckDB reference queries for `postpulse.plans.authors`."""

from postpulse.plans import shared_sql as sql

PROFILE_HISTORY = f"""
WITH {sql.DEDUPLICATED_POSTS},
marked AS (
    SELECT user_id, id, posted_at, "user".screen_name, "user".name, "user".location,
        ["user".screen_name, "user".name, "user".location] AS profile,
        profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY posted_at, id)
            AS opens
    FROM dated WHERE user_id IS NOT NULL AND "user" IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY posted_at, id)::INT AS version
    FROM marked)
SELECT user_id, version, screen_name, name, location, min(posted_at) AS valid_from,
    lead(min(posted_at)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS posts
FROM numbered GROUP BY user_id, version, screen_name, name, location
"""

FOLLOWER_GROWTH = f"""
WITH {sql.DEDUPLICATED_POSTS},
daily AS (
    SELECT user_id, dt, last("user".followers_count ORDER BY posted_at, id) AS followers
    FROM dated WHERE user_id IS NOT NULL AND "user".followers_count BETWEEN 0 AND 2147483647
    GROUP BY ALL),
calendar AS (
    SELECT user_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM daily GROUP BY user_id)
SELECT c.user_id, c.dt, followers, d.dt = c.dt AS observed,
    followers - lag(followers) OVER (PARTITION BY c.user_id ORDER BY c.dt) AS gain
FROM calendar c ASOF JOIN daily d ON d.user_id = c.user_id AND c.dt >= d.dt
"""

COORDINATED_BURSTS = f"""
WITH {sql.DEDUPLICATED_POSTS},
copies AS (
    SELECT id, user_id, posted_at, trim(regexp_replace(
        {sql.remove_patterns(sql.clean_text("text"), "https?://[^ ]*")}, ' +', ' ', 'g')) AS message
    FROM dated WHERE user_id IS NOT NULL),
marked AS (
    SELECT *, posted_at - INTERVAL 600 SECOND
        > lag(posted_at) OVER (PARTITION BY message ORDER BY posted_at) AS opens
    FROM copies WHERE length(message) >= 20 AND NOT starts_with(message, 'rt @')),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY message ORDER BY posted_at) AS run
    FROM marked)
SELECT min(id) AS first_post_id, message, min(posted_at) AS started_at, max(posted_at) AS ended_at,
    count(*) AS posts, count(DISTINCT user_id) AS authors
FROM numbered GROUP BY message, run HAVING authors >= 3
"""

AUTOMATION_SIGNALS = f"""
WITH {sql.DEDUPLICATED_POSTS},
spaced AS (
    SELECT user_id, posted_at, text,
        epoch(posted_at) - epoch(lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at))
            AS gap
    FROM dated WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS posts, median(gap) AS median_gap, max(alike) / count(gap) AS regularity,
    count(DISTINCT hour(posted_at))::INT AS active_hours, count(DISTINCT text) AS distinct_texts,
    count(*) FILTER (regexp_matches(text, 'https?://')) / count(*) AS link_share
FROM (SELECT *, count(gap) OVER (PARTITION BY user_id, gap) AS alike FROM spaced)
GROUP BY user_id HAVING count(*) >= 5
"""

RETENTION = f"""
WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES},
activity AS (
    SELECT term, user_id, dt, min(dt) OVER (PARTITION BY term, user_id) AS cohort_date
    FROM dated JOIN term_matches USING (id) WHERE user_id IS NOT NULL),
cohorts AS (
    SELECT term, cohort_date, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT term, cohort_date, (dt - cohort_date)::INT AS day_offset,
    count(DISTINCT user_id) AS active_authors, cohort_size,
    active_authors / cohort_size AS retention
FROM activity JOIN cohorts USING (term, cohort_date) GROUP BY term, cohort_date, dt, cohort_size
"""

RESPONSE_TIMES = f"""
WITH {sql.DEDUPLICATED_POSTS},
timed AS (SELECT m.*, epoch(posted_at)::BIGINT AS second FROM mentions m JOIN dated USING (id))
SELECT c.id, c.account_id, r.id AS response_id, r.second - c.second AS response_seconds
FROM timed c LEFT JOIN timed r ON r.author = c.account_id AND r.account_id = c.author
    AND r.second - c.second BETWEEN 1 AND 86400
QUALIFY row_number() OVER (PARTITION BY c.id, c.account_id ORDER BY r.second, r.id) = 1
"""

REPOST_REACH = f"""
WITH {sql.DEDUPLICATED_POSTS},
originals AS (
    SELECT id, user_id, posted_at, 'RT @' || "user".screen_name || ': ' || text AS reposted_as
    FROM dated QUALIFY row_number() OVER (PARTITION BY reposted_as ORDER BY posted_at, id) = 1),
reposters AS (
    SELECT text AS reposted_as, user_id AS reposter, count(*) AS n, min(posted_at) AS first_at,
        max(posted_at) AS last_at,
        max("user".followers_count) FILTER ("user".followers_count BETWEEN 0 AND 2147483647)
            AS followers
    FROM dated WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT id, user_id, posted_at, sum(n)::BIGINT AS reposts, count(*) AS reposters,
    coalesce(sum(followers), 0)::BIGINT AS audience, min(first_at) AS first_repost_at,
    max(last_at) AS last_repost_at
FROM originals JOIN reposters USING (reposted_as) GROUP BY ALL
"""
