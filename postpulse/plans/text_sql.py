"""DuckDB reference queries for `postpulse.plans.text`."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.text import MONITORED_SUBJECTS

_DECODED_BODY = sql.clean_text("body", decode=True)

CLEANED_BODIES = (
    f"SELECT clipping_id, {sql.clean_text('body')} AS cleaned FROM clippings"
)

DECODED_BODIES = f"SELECT clipping_id, {_DECODED_BODY} AS cleaned FROM clippings"

TOKEN_LISTS = f"""
WITH cut AS (
    SELECT doc_id, {sql.extract_words("coalesce(text, '')")} AS every,
        (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stops
    FROM documents),
lists AS (SELECT *, [w FOR w IN every IF NOT list_contains(stops, w)] AS kept FROM cut)
SELECT doc_id, coalesce(array_to_string(every, ' '), '') AS words,
    coalesce(array_to_string(kept, ' '), '') AS filtered,
    len(every)::INT AS n_words, len(kept)::INT AS n_filtered
FROM lists
"""

ANNOTATED_TITLES = sql.select_annotated_words("clippings", "title")

OUTLET_TONE = f"""
WITH articles AS (SELECT *, clipping_id AS id FROM clippings WHERE published_at IS NOT NULL),
{sql.score_ctes("articles", _DECODED_BODY)}
SELECT coalesce(outlet, '(none)') AS outlet, timezone('UTC', published_at)::DATE AS dt,
    count(*) AS articles, count(*) FILTER (score < 0) AS negative_articles,
    sum(words)::BIGINT AS words, 1000 * sum(score) / nullif(sum(words), 0) AS tone,
    avg(valence) AS mean_valence, first(id ORDER BY score, id) AS worst_clipping_id
FROM articles JOIN scores USING (id) GROUP BY ALL
"""

SUBJECT_CONTEXTS = f"""
WITH {sql.RATINGS}
SELECT clipping_id, row_number() OVER (PARTITION BY clipping_id ORDER BY place)::INT - 1 AS pos,
    palavra AS subject, array_to_string(list(palavra) OVER nearby, ' ') AS context,
    (sum(coalesce(worth, 0)) OVER nearby - coalesce(worth, 0))::INT AS score
FROM ({sql.select_words("clippings", _DECODED_BODY)}) LEFT JOIN polarities USING (palavra)
WINDOW nearby AS (PARTITION BY clipping_id ORDER BY place ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY palavra IN {MONITORED_SUBJECTS}
"""

PRESS_LAGS = f"""
WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES},
span AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM dated),
social AS (
    SELECT term, hour_start, count(*) AS x FROM dated JOIN term_matches USING (id) GROUP BY ALL),
press AS (
    SELECT term, hour_start, count(*) AS y
    FROM (
        SELECT date_trunc('hour', timezone('UTC', published_at)) AS hour_start,
            {sql.tokens("title")} AS offered
        FROM clippings
    ) JOIN span USING (hour_start) JOIN terms ON {sql.matches("offered", "wanted")} GROUP BY ALL),
shared AS (SELECT term FROM social INTERSECT SELECT term FROM press),
series AS (
    SELECT term, hour_start, coalesce(x, 0) AS x, coalesce(y, 0) AS y
    FROM (SELECT term, unnest((SELECT list(hour_start) FROM span)) AS hour_start FROM shared)
    LEFT JOIN social USING (term, hour_start) LEFT JOIN press USING (term, hour_start))
SELECT a.term, lag_hours::INT AS lag_hours, count(b.y) AS hours,
    nullif(corr(a.x, b.y), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, unnest(range(-12, 13)) AS lag_hours FROM series) a
LEFT JOIN series b ON b.term = a.term AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY ALL
"""
