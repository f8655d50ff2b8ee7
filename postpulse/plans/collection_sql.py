"""DuckDB reference queries for `postpulse.plans.collection`."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.collection import (
    CAPTURED_TERMS,
    PUBLISH_SUBSCRIPTION,
    RELAY_SUBSCRIPTION,
)

COLLECTED_WORDS = f"""
WITH {sql.MESSAGES}, {sql.TERMS},
tracked AS (
    SELECT * FROM (SELECT *, {sql.tokens("text")} AS offered FROM statuses WHERE "user".lang = 'pt')
    SEMI JOIN terms ON {sql.matches("offered", "wanted")}),
compact AS ({sql.compact("tracked", "received_at")})
SELECT * EXCLUDE (received_at), received_at::DATE AS dt, hour(received_at)::INT AS hour
FROM ({sql.select_annotated_words("compact", "descricao")})
"""

WORDS_ANNOTATED_AS_OF = f"""
WITH {sql.DELIVERIES},
occurrences AS (
    SELECT id, date_trunc('minute', received_at) AS batch_minute,
        unnest({sql.extract_words(sql.clean_text("text"))}) AS palavra
    FROM deliveries WHERE "user".lang = 'pt'),
asked AS (SELECT DISTINCT batch_minute, palavra FROM occurrences),
in_force AS (
    SELECT batch_minute, e.* FROM asked a JOIN lexicon_edits e ON lower(e.palavra) = a.palavra
    WHERE verb IN ('put', 'remove')
        AND timezone('UTC', edited_at) < batch_minute + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY batch_minute, target, e.palavra ORDER BY edited_at DESC, edit_id DESC) = 1),
originals AS (
    SELECT 'polarity' AS target, * FROM polarity_lexicon
    UNION ALL BY NAME SELECT 'affect' AS target, * FROM affect_lexicon
    UNION ALL BY NAME SELECT 'stop' AS target, word AS palavra FROM stop_words),
entries AS (
    SELECT * FROM (
        SELECT batch_minute, o.* FROM asked a JOIN originals o ON lower(o.palavra) = a.palavra
    ) ANTI JOIN in_force USING (batch_minute, target, palavra)
    UNION ALL BY NAME SELECT * FROM in_force WHERE verb = 'put')
SELECT id, batch_minute, palavra, p.negativo, p.positivo, a.valencia_media, a.alerta_media
FROM occurrences
ANTI JOIN (SELECT batch_minute, lower(palavra) AS palavra FROM entries WHERE target = 'stop')
    USING (batch_minute, palavra)
LEFT JOIN (FROM entries WHERE target = 'polarity') p USING (batch_minute, palavra)
LEFT JOIN (FROM entries WHERE target = 'affect') a USING (batch_minute, palavra)
"""

MINUTE_LOG = f"""
WITH {sql.DELIVERIES},
timed AS (
    SELECT date_trunc('minute', received_at) AS batch_minute, "user".lang = 'pt' AS is_kept, text
    FROM deliveries),
kept_rows AS (FROM timed WHERE is_kept),
given AS (
    SELECT batch_minute, count(*) AS n FROM ({sql.select_annotated_words("kept_rows", sql.clean_text("text"))})
    GROUP BY ALL)
SELECT batch_minute, count(*) AS received, count(*) FILTER (is_kept) AS kept,
    coalesce(max(n), 0) AS word_rows, word_rows > 0 AS written
FROM timed LEFT JOIN given USING (batch_minute) GROUP BY batch_minute
"""

# Expected records after decoding the published Avro values.
PUBLISHED_RECORDS = f"""
WITH {sql.MESSAGES},
taken AS (
    FROM statuses
    WHERE {sql.matches_any("text", PUBLISH_SUBSCRIPTION.track)} OR "user".id IN {list(PUBLISH_SUBSCRIPTION.follow)})
{sql.select_flat_records("taken", "message_id")}
"""

RELAYED_HASHTAGS = f"""
WITH {sql.MESSAGES},
uses AS (
    SELECT *, unnest(hashtags) AS element, generate_subscripts(hashtags, 1)::INT - 1 AS pos
    FROM statuses WHERE lang = 'pt' AND {sql.matches_any("text", RELAY_SUBSCRIPTION.track)})
SELECT (row_number() OVER (ORDER BY received_at, message_id, pos) - 1)::VARCHAR AS message_key,
    'hashtags' AS topic, text AS value, message_id, pos, element ->> '$.text' AS hashtag
FROM uses
"""

CAPTURED_LINES = f"""
WITH {sql.MESSAGES}
SELECT message_id, 'hadoop' AS topic, NULL::VARCHAR AS message_key, payload AS value
FROM messages
WHERE payload IS NOT NULL
    AND (kind <> 'status' OR {sql.matches_any("doc ->> '$.text'", CAPTURED_TERMS)})
ORDER BY received_at, message_id LIMIT 1000
"""

POST_ARCHIVE = f"""
WITH {sql.MESSAGES}
SELECT id, count(*) OVER post AS deliveries, min(received_at) OVER post AS first_received,
    received_at AS last_received, {sql.parse_timestamp("created_at")} AS posted_at,
    {sql.parse_timestamp('"user".created_at')} AS account_created, lang, text, "user".id AS user_id,
    "user".screen_name, "user".followers_count, "user".friends_count,
    coordinates.coordinates[2] AS latitude, coordinates.coordinates[1] AS longitude,
    len(hashtags)::INT AS hashtags, len(user_mentions)::INT AS mentions
FROM statuses WINDOW post AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
"""
