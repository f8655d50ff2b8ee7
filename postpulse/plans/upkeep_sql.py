"""DuckDB reference queries for `postpulse.plans.upkeep`."""

from postpulse.plans import shared_sql as sql

_EDITED_LEXICONS_CTE = """
last_edits AS (
    FROM lexicon_edits
    WHERE target IN ('polarity', 'affect', 'stop') AND verb IN ('put', 'remove')
        AND palavra IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target, palavra ORDER BY edited_at DESC, edit_id DESC) = 1),
puts AS (FROM last_edits WHERE verb = 'put'),
edited AS (
    SELECT * FROM (
        SELECT 'polarity' AS target, * FROM polarity_lexicon
        UNION ALL BY NAME SELECT 'affect' AS target, * FROM affect_lexicon
        UNION ALL BY NAME SELECT 'stop' AS target, word AS palavra FROM stop_words
    ) ANTI JOIN last_edits USING (target, palavra)
    UNION ALL BY NAME
    SELECT target, palavra, negativo, positivo FROM puts WHERE target = 'polarity'
    UNION ALL BY NAME
    SELECT target, palavra, valencia_media, alerta_media FROM puts WHERE target = 'affect'
    UNION ALL BY NAME
    SELECT target, palavra FROM puts WHERE target = 'stop')"""

BACKFILLED_WORDS = f"""
WITH {sql.DEDUPLICATED_POSTS},
kept AS (FROM dated WHERE "user".lang = 'pt'),
compact AS ({sql.compact("kept", "dt")})
SELECT * EXCLUDE (dt), dt FROM ({sql.select_annotated_words("compact", "descricao")})
"""

COMPLIANT_ARCHIVE = f"""
WITH {sql.DEDUPLICATED_POSTS},
marked AS (
    SELECT *, EXISTS (
        FROM notices n WHERE kind = 'scrub_geo' AND n.user_id = f.user_id AND status_id >= f.id
    ) AS scrubbed
    FROM firsts f WHERE NOT EXISTS (FROM notices WHERE kind = 'delete' AND status_id = f.id))
SELECT id, user_id, text, scrubbed, if(scrubbed, NULL, coordinates.coordinates[2]) AS latitude,
    if(scrubbed, NULL, coordinates.coordinates[1]) AS longitude
FROM marked
"""

LATEST_PROFILES = f"""
WITH {sql.DELIVERIES}
SELECT user_id, id AS last_post_id, "user".screen_name, "user".name, "user".location, "user".lang,
    "user".followers_count, "user".friends_count,
    min(received_at) OVER account AS first_seen, max(received_at) OVER account AS last_seen
FROM deliveries WHERE user_id IS NOT NULL AND "user" IS NOT NULL
WINDOW account AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC, received_at DESC) = 1
"""

EDITED_LEXICONS = f"WITH {_EDITED_LEXICONS_CTE} SELECT * FROM edited"

CHANGED_SCORES = f"""
WITH {sql.SCORES}, {_EDITED_LEXICONS_CTE},
new_worths AS (
    SELECT palavra, sign(sum(coalesce(positivo, 0) - coalesce(negativo, 0))) AS worth FROM edited
    WHERE palavra NOT IN (SELECT lower(palavra) FROM edited WHERE target = 'stop') GROUP BY ALL),
new_scores AS (
    SELECT id, sum(worth) AS total
    FROM (SELECT id, unnest({sql.extract_words(sql.clean_text("text"))}) AS palavra FROM firsts)
    JOIN new_worths USING (palavra) GROUP BY id)
SELECT id, score AS old_score, coalesce(total, 0)::BIGINT AS new_score,
    sign(old_score) <> sign(new_score) AS flipped
FROM scores LEFT JOIN new_scores USING (id) WHERE old_score <> new_score
"""

LEXICON_ISSUES = """
WITH entries (lexicon, palavra, a, b) AS (
    SELECT 'polarity', coalesce(palavra, ''), negativo, positivo FROM polarity_lexicon
    UNION ALL
    SELECT 'affect', coalesce(palavra, ''), valencia_media, alerta_media FROM affect_lexicon),
checked AS (
    SELECT lexicon, palavra, count(*) AS entries,
        NOT regexp_full_match(palavra, '[a-z'']{3,}') AS unmatchable,
        palavra IN (SELECT lower(word) FROM stop_words) AS stop_word, count(*) > 1 AS repeated,
        count(DISTINCT (a, b)) > 1 AS conflicting, bool_or(a IS NULL OR b IS NULL) AS missing_score
    FROM entries GROUP BY lexicon, palavra)
SELECT lexicon, palavra, issue, entries
FROM checked
    UNPIVOT (holds FOR issue IN (unmatchable, stop_word, repeated, conflicting, missing_score))
WHERE holds
"""

FAILED_CHECKS = f"""
WITH {sql.DELIVERIES},
checked AS (
    SELECT received_at::DATE AS dt, coalesce(replace(text, ' ', ''), '') = '' AS no_text,
        author IS NULL AS no_author, posted_at IS NULL AS bad_date,
        received_at > posted_at + INTERVAL 600 SECOND AS late, received_at < posted_at AS early,
        coordinates IS NOT NULL AND (
            len(coordinates.coordinates) = 2 AND abs(coordinates.coordinates[1]) <= 180
            AND abs(coordinates.coordinates[2]) <= 90) IS NOT TRUE AS bad_point,
        "user".followers_count NOT BETWEEN 0 AND 2147483647 AS bad_followers,
        row_number() OVER (PARTITION BY id ORDER BY received_at) > 1 AS redelivered
    FROM deliveries)
SELECT dt, rule, count(*) AS checked, count(*) FILTER (fails) AS failed
FROM checked UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE (dt)))) GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH {sql.MESSAGES},
timed AS (
    SELECT connection_id, date_trunc('hour', received_at) AS hour_start, kind,
        greatest(if(kind = 'limit', {sql.json_integer("limit.track")}, 0), 0) AS total
    FROM messages),
hourly AS (
    SELECT connection_id, hour_start, count(*) AS lines,
        count(*) FILTER (kind = 'status') AS statuses,
        count(*) FILTER (kind = 'malformed') AS malformed,
        count(*) FILTER (kind = 'warning') AS warnings,
        count(*) FILTER (kind = 'disconnect') AS disconnects,
        max(max(total)) OVER (PARTITION BY connection_id ORDER BY hour_start) AS reached
    FROM timed GROUP BY connection_id, hour_start)
SELECT * EXCLUDE (reached),
    reached - lag(reached, 1, 0) OVER (PARTITION BY connection_id ORDER BY hour_start) AS withheld,
    statuses / nullif(statuses::DOUBLE + withheld, 0) AS delivered_share
FROM hourly
"""

CLIENT_LANGUAGE_CUBE = f"""
WITH {sql.DEDUPLICATED_POSTS},
labelled AS (
    SELECT user_id, coalesce(nullif({sql.remove_patterns("source", "<[^>]*>")}, ''), '(none)') AS c,
        coalesce(nullif(lang, ''), '(none)') AS p, coalesce(nullif("user".lang, ''), '(none)') AS a
    FROM firsts)
SELECT grouping(c, p, a)::INT AS rolled_up, coalesce(c, '(all)') AS client,
    coalesce(p, '(all)') AS post_lang, coalesce(a, '(all)') AS author_lang, count(*) AS posts,
    count(DISTINCT user_id) AS authors, count(*) / (SELECT count(*) FROM firsts) AS share
FROM labelled GROUP BY CUBE (c, p, a) HAVING count(*) > 0
"""

TERM_YIELD = f"""
WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES},
matched AS (
    SELECT term, id, received_at, "user".lang = 'pt' AS collected,
        count(*) OVER (PARTITION BY id) = 1 AS sole
    FROM term_matches JOIN firsts USING (id))
SELECT term, count(id) AS posts, count(*) FILTER (collected) AS collected_posts,
    count(*) FILTER (collected AND sole) AS sole_posts, max(received_at) AS last_match_at
FROM terms LEFT JOIN matched USING (term) GROUP BY term
"""

# Use the post archive's columns as a proxy for the declared schema.
SCHEMA_DRIFT_FINDINGS = f"""
WITH {sql.MESSAGES},
members AS (
    SELECT received_at, key AS member, type FROM messages, json_each(doc) WHERE kind = 'status'
    UNION ALL
    SELECT received_at, 'user.' || key, type FROM messages, json_each(doc, '$.user')
    WHERE kind = 'status' AND json_type(doc, '$.user') = 'OBJECT'),
seen AS (
    SELECT member,
        CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(*) AS lines, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM members WHERE type <> 'NULL' GROUP BY ALL),
declared AS (
    SELECT member,
        CASE WHEN column_type LIKE 'STRUCT%' THEN 'object'
            WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'number' END AS declared_type
    FROM (
        SELECT column_name AS member, column_type
        FROM (DESCRIBE SELECT * EXCLUDE (user_id, received_at) FROM posts)
        UNION ALL
        SELECT 'user.' || column_name, column_type FROM (DESCRIBE SELECT "user".* FROM posts)))
SELECT seen.*,
    CASE WHEN declared_type IS NULL THEN 'undeclared'
        WHEN declared_type <> json_type THEN 'mistyped' ELSE 'expected' END AS finding
FROM seen LEFT JOIN declared USING (member)
"""

GEOCODED_POSTS = f"""
WITH {sql.DEDUPLICATED_POSTS},
named AS (
    SELECT id, user_id, coordinates.coordinates[2] AS north, coordinates.coordinates[1] AS east,
        abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0) AS usable,
        nullif(trim({sql.clean_text("""split_part("user".location, ',', 1)""")}, ' '), '') AS place
    FROM firsts),
known AS (
    SELECT place, median(north) AS place_north, median(east) AS place_east
    FROM (
        SELECT place, median(north) AS north, median(east) AS east FROM named
        WHERE usable AND user_id IS NOT NULL GROUP BY place, user_id)
    GROUP BY place HAVING count(*) >= 3)
SELECT id, place,
    CASE WHEN usable THEN 'point' WHEN place_north IS NULL THEN 'none' ELSE 'profile' END AS basis,
    if(usable, north, place_north) AS latitude, if(usable, east, place_east) AS longitude
FROM named LEFT JOIN known USING (place)
"""
