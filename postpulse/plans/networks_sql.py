"""DuckDB reference queries for the `postpulse.plans.networks` results expressible in SQL."""

from postpulse.plans import shared_sql as sql

_LINKS = f"""{sql.DEDUPLICATED_POSTS},
links (a, b) AS (
    SELECT author, account_id FROM mentions UNION SELECT account_id, author FROM mentions)"""

COMPONENTS = f"""
WITH RECURSIVE {_LINKS},
reached (account_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = account_id WHERE origin < b)
SELECT account_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY account_id
"""

DISTANCES = f"""
WITH RECURSIVE {_LINKS},
reached (account_id, hops, nearest_followed) USING KEY (account_id) AS (
    SELECT DISTINCT a, 0, a FROM links WHERE a IN (SELECT unnest(follow) FROM subscriptions)
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_followed) FROM reached JOIN links ON a = account_id
    WHERE b NOT IN (SELECT account_id FROM recurring.reached) GROUP BY b)
SELECT * FROM (SELECT DISTINCT a AS account_id FROM links) LEFT JOIN reached USING (account_id)
"""

CASCADES = f"""
WITH RECURSIVE {sql.DEDUPLICATED_POSTS},
adoptions AS (
    SELECT tag, author AS account_id, min(id) AS adoption_id
    FROM firsts JOIN tags USING (id) WHERE author IS NOT NULL GROUP BY ALL),
parents AS (
    SELECT a.*, arg_min(e.author, e.id) AS parent_id
    FROM adoptions a LEFT JOIN (FROM mentions JOIN tags USING (id)) e
        ON e.tag = a.tag AND e.account_id = a.account_id AND e.id < a.adoption_id
    GROUP BY ALL),
traced AS (
    SELECT *, account_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, root_id, depth + 1
    FROM parents p JOIN traced t ON t.tag = p.tag AND t.account_id = p.parent_id)
SELECT *, count(*) OVER (PARTITION BY tag, root_id) AS cascade_size FROM traced
"""

THREADS = f"""
WITH RECURSIVE {sql.SCORES},
replies AS (
    SELECT post_id AS id, target_id AS parent_id FROM post_links
    WHERE kind = 'reply' AND target_id < post_id
        AND post_id IN (SELECT id FROM posts) AND target_id IN (SELECT id FROM posts)),
paths (id, path) AS (
    SELECT DISTINCT parent_id, [parent_id] FROM replies
    WHERE parent_id NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT replies.id, list_append(path, replies.id)
    FROM paths JOIN replies ON parent_id = paths.id),
reactions AS (
    SELECT ancestor AS id, count(*) AS below, avg(score) AS reaction_score
    FROM (SELECT score, unnest(path[:-2]) AS ancestor FROM paths JOIN scores USING (id))
    GROUP BY ALL)
SELECT id, path[1] AS root_id, path[-2] AS parent_id, len(path)::INT - 1 AS depth,
    row_number() OVER (PARTITION BY path[1] ORDER BY path) - 1 AS position,
    coalesce(below, 0) AS descendants, score, reaction_score
FROM paths JOIN scores USING (id) LEFT JOIN reactions USING (id)
"""
