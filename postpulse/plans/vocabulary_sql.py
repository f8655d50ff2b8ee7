"""DuckDB reference queries for `postpulse.plans.vocabulary`."""

from postpulse.plans import shared_sql as sql

TOP_WORDS = f"""
WITH {sql.SCORES},
counts AS (
    SELECT dt, if(worth > 0, 'positive', 'negative') AS polarity, palavra,
        count(*) AS occurrences, count(DISTINCT id) AS posts
    FROM dated JOIN word_rows USING (id) WHERE worth <> 0 GROUP BY ALL)
SELECT dt, polarity,
    row_number() OVER (PARTITION BY dt, polarity ORDER BY occurrences DESC, palavra)::INT AS rank,
    palavra, occurrences, posts
FROM counts QUALIFY rank <= 20
"""

COVERAGE = f"""
WITH {sql.SCORES},
marked AS (
    SELECT id, coalesce(lang, '(none)') AS lang, palavra,
        palavra IN (SELECT palavra FROM polarity_lexicon) AS by_polarity,
        palavra IN (SELECT palavra FROM affect_lexicon) AS by_affect
    FROM firsts LEFT JOIN word_rows USING (id))
SELECT lang, count(DISTINCT id) AS posts,
    count(DISTINCT id) FILTER (by_polarity OR by_affect) AS covered_posts, count(palavra) AS words,
    count(*) FILTER (by_polarity) AS polarity_words, count(*) FILTER (by_affect) AS affect_words,
    count(DISTINCT palavra) AS vocabulary,
    count(DISTINCT palavra) FILTER (by_polarity OR by_affect) AS covered_vocabulary
FROM marked GROUP BY lang
"""

# DuckDB measures edit distance in bytes, so first replace each non-ASCII character with one byte.
MISSING_WORDS = f"""
WITH {sql.SCORES},
entries AS (SELECT palavra FROM polarity_lexicon UNION SELECT palavra FROM affect_lexicon),
counts AS (
    SELECT palavra, count(DISTINCT user_id) AS authors, count(*) AS occurrences
    FROM firsts JOIN word_rows USING (id) ANTI JOIN entries USING (palavra)
    WHERE lang = 'pt' GROUP BY ALL),
ranked AS (
    SELECT row_number() OVER (ORDER BY authors DESC, occurrences DESC, palavra)::INT AS rank, *
    FROM counts QUALIFY rank <= 500)
SELECT r.*, min(e.palavra) AS near_entry
FROM ranked r
LEFT JOIN (SELECT *, regexp_replace(palavra, '[^ -~]', '?', 'g') AS plain FROM entries) e
    ON levenshtein(r.palavra, plain) = 1
GROUP BY ALL
"""

POLARITY_PROPOSALS = f"""
WITH {sql.SCORES},
counts AS (
    SELECT palavra, count(DISTINCT id) FILTER (score > 0) AS positive_posts,
        count(DISTINCT id) FILTER (score < 0) AS negative_posts
    FROM word_rows JOIN scores USING (id) WHERE worth IS NULL GROUP BY ALL),
weighed AS (
    SELECT *, (positive_posts + 1) * (SELECT count(*) + 2 FROM scores WHERE score < 0) AS pro,
        (negative_posts + 1) * (SELECT count(*) + 2 FROM scores WHERE score > 0) AS contra
    FROM counts WHERE positive_posts + negative_posts >= 10)
SELECT palavra, positive_posts, negative_posts, pro / contra AS odds,
    CASE WHEN pro >= 2 * contra THEN 'positive' WHEN 2 * pro <= contra THEN 'negative'
        ELSE 'neutral' END AS proposal
FROM weighed
"""

GOLD_LABELS = """
SELECT post_id AS id, any_value(label) AS gold
FROM (
    SELECT post_id, label FROM post_labels WHERE label IN ('positive', 'neutral', 'negative')
    GROUP BY post_id, label
    QUALIFY rank() OVER (PARTITION BY post_id ORDER BY count(DISTINCT annotator) DESC) = 1)
GROUP BY post_id HAVING count(*) = 1
"""

LABEL_AGREEMENT = f"""
WITH {sql.SCORES},
tones (label, sign) AS (VALUES ('positive', 1), ('neutral', 0), ('negative', -1)),
cells AS (
    SELECT g.label AS gold, p.label AS predicted, (
        SELECT count(*) FROM scores JOIN ({GOLD_LABELS}) votes USING (id)
        WHERE votes.gold = g.label AND sign(score) = p.sign) AS posts
    FROM tones g, tones p)
SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY gold), 0) AS share_of_gold,
    posts / nullif(sum(posts) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells
"""

COLLOCATIONS = f"""
WITH {sql.SCORES},
pairs AS (
    SELECT id, palavra AS first_word,
        lead(palavra) OVER (PARTITION BY id ORDER BY place) AS second_word
    FROM word_rows QUALIFY second_word IS NOT NULL),
counts AS (
    SELECT first_word, second_word, count(*) AS occurrences, count(DISTINCT id) AS posts
    FROM pairs GROUP BY ALL),
weighed AS (
    SELECT *, occurrences * sum(occurrences) OVER () AS observed,
        sum(occurrences) OVER (PARTITION BY first_word)
            * sum(occurrences) OVER (PARTITION BY second_word) AS expected
    FROM counts)
SELECT first_word, second_word, occurrences, posts, observed / expected AS lift
FROM weighed WHERE posts >= 5 AND observed >= 2 * expected
"""

_PROPAGATION_PASS = """
masses_{after} AS MATERIALIZED (
    SELECT palavra, worth, count(*) AS posts,
        coalesce((worth > 0)::DOUBLE, avg(positive_mean)) AS positive_mass,
        coalesce((worth < 0)::DOUBLE, avg(negative_mean)) AS negative_mass
    FROM uses JOIN (
        SELECT id, avg(positive_mass) AS positive_mean, avg(negative_mass) AS negative_mean
        FROM uses JOIN masses_{before} USING (palavra) GROUP BY id
    ) USING (id) GROUP BY palavra, worth)"""

PROPAGATED_POLARITY = f"""
WITH {sql.SCORES},
uses AS MATERIALIZED (SELECT DISTINCT id, palavra, worth FROM word_rows),
masses_0 AS (
    SELECT DISTINCT palavra, coalesce(worth > 0, false)::DOUBLE AS positive_mass,
        coalesce(worth < 0, false)::DOUBLE AS negative_mass
    FROM uses),
{",".join(_PROPAGATION_PASS.format(before=n, after=n + 1) for n in range(10))}
SELECT palavra, posts, positive_mass, negative_mass FROM masses_10 WHERE worth IS NULL
"""

WORD_SHIFTS = f"""
WITH {sql.SCORES},
days AS (
    SELECT dt, count(*) AS posts, avg(score) AS mean FROM dated JOIN scores USING (id) GROUP BY dt),
uses AS (SELECT dt, palavra, worth FROM dated JOIN word_rows USING (id) WHERE worth <> 0),
shifts AS (
    SELECT today.dt, palavra, count(*) FILTER (uses.dt = today.dt) AS occurrences,
        count(*) FILTER (uses.dt = eve.dt) AS occurrences_before,
        worth * (occurrences * eve.posts - occurrences_before * today.posts)
            / (today.posts * eve.posts) AS shift,
        today.mean - eve.mean AS score_change
    FROM days today JOIN days eve ON eve.dt = today.dt - 1
    JOIN uses ON uses.dt BETWEEN eve.dt AND today.dt
    GROUP BY today.dt, today.posts, today.mean, eve.posts, eve.mean, palavra, worth)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY abs(shift) DESC, palavra)::INT AS rank,
    * EXCLUDE (dt)
FROM shifts WHERE shift <> 0 QUALIFY rank <= 10
"""

READER_AGREEMENT = """
WITH judgements AS (
    SELECT post_id, annotator, min(label) AS label FROM post_labels
    WHERE label IN ('negative', 'neutral', 'positive')
    GROUP BY ALL HAVING count(DISTINCT label) = 1),
pairs AS (
    SELECT a.annotator, a.label AS own, b.label AS other
    FROM judgements a JOIN judgements b ON a.post_id = b.post_id AND a.annotator <> b.annotator),
compared AS (
    SELECT annotator, count(*) AS n, avg((own = other)::INT) AS agreement,
        avg((own = 'negative')::INT) * avg((other = 'negative')::INT)
        + avg((own = 'neutral')::INT) * avg((other = 'neutral')::INT)
        + avg((own = 'positive')::INT) * avg((other = 'positive')::INT) AS by_chance
    FROM pairs GROUP BY annotator)
SELECT annotator, count(*) AS posts, coalesce(n, 0) AS comparisons, agreement,
    (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM judgements LEFT JOIN compared USING (annotator) GROUP BY annotator, n, agreement, by_chance
"""
