"""DuckDB reference queries for `postpulse.plans.records`."""

from postpulse.plans import shared_sql as sql

MESSAGE_KINDS = f"""
WITH {sql.MESSAGES}
SELECT message_id, kind, id AS post_id FROM messages LEFT JOIN statuses USING (message_id)
"""

CONTROL_NOTICES = f"""
WITH {sql.MESSAGES}
SELECT message_id, received_at, kind,
    CASE kind WHEN 'delete' THEN {sql.json_integer("delete.status.id")} END AS status_id,
    CASE kind
        WHEN 'delete' THEN {sql.json_integer("delete.status.user_id")}
        WHEN 'scrub_geo' THEN {sql.json_integer("scrub_geo.user_id")}
    END AS user_id,
    CASE kind
        WHEN 'scrub_geo' THEN {sql.json_integer("scrub_geo.up_to_status_id")}
    END AS up_to_status_id,
    CASE kind WHEN 'limit' THEN {sql.json_integer("limit.track")} END AS limit_track,
    CASE kind WHEN 'warning' THEN doc ->> '$.warning.code' END AS warning_code,
    CASE kind WHEN 'warning' THEN doc ->> '$.warning.message' END AS warning_message,
    CASE kind
        WHEN 'warning' THEN {sql.json_integer("warning.percent_full", "INT")}
    END AS percent_full
FROM messages WHERE kind IN ('delete', 'limit', 'scrub_geo', 'warning')
"""

FLAT_POSTS = sql.select_flat_records("posts")

POST_SUMMARIES = """
WITH narrowed AS (
    SELECT id, id_str, created_at, timestamp_ms, lang, text, "user".id AS user_id,
        "user".id_str AS user_id_str, "user".name AS user_name,
        "user".screen_name AS user_screen_name, "user".location AS user_location,
        "user".url AS user_url, "user".description AS user_description,
        "user".followers_count AS user_followers_count, "user".friends_count AS user_friends_count,
        [tag.text FOR tag IN coalesce(entities.hashtags, [])] AS tags,
        [m.id || ':' || m.id_str || ':' || m.screen_name || ':' || m.name
            FOR m IN coalesce(entities.user_mentions, [])] AS accounts
    FROM posts)
SELECT * EXCLUDE (tags, accounts), coalesce(array_to_string(tags, ','), '') AS hashtags,
    coalesce(array_to_string(accounts, ','), '') AS mentions
FROM narrowed
WHERE COLUMNS(* EXCLUDE (user_location, user_url, user_description)) IS NOT NULL
    AND list_count(tags) = len(tags) AND list_count(accounts) = len(accounts)
"""

TERM_MATCHES = (
    f"WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES} SELECT * FROM term_matches"
)

ROUTED_POSTS = f"""
WITH {sql.DEDUPLICATED_POSTS},
tracked AS (
    SELECT DISTINCT subscription_id, id, true AS hit
    FROM (SELECT subscription_id, {sql.tokens("unnest(track)")} AS wanted FROM subscriptions)
    JOIN (SELECT id, {sql.tokens("text")} AS offered FROM firsts)
        ON {sql.matches("offered", "wanted")})
SELECT subscription_id, id, topic, hit IS NOT NULL AS by_track,
    coalesce(list_contains(follow, author), false) AS by_follow
FROM subscriptions
JOIN firsts ON coalesce(len(languages), 0) = 0 OR list_contains(languages, lang)
LEFT JOIN tracked USING (subscription_id, id)
WHERE by_track OR by_follow OR coalesce(len(track), 0) + coalesce(len(follow), 0) = 0
"""
