"""Unoptimised DuckDB reference queries for the `postpulse.llm.queries` results SQL can express."""

from string import ascii_lowercase, ascii_uppercase

from postpulse.llm.license_templates import PHRASES
from postpulse.llm.queries import URL_RULES


def _lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_lower("text")} AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
cut AS (SELECT doc_id, regexp_extract_all({_lower("text")}, '[^ \t-\r]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 2], ' ') AS shingle
    FROM cut, unnest(range(1, greatest(len(words) - 1, 2))) AS places(place) WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM cut LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL),
links AS (
    SELECT source, target FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# The columns of the licence findings that do not depend on the templates.
LICENSE_MENTIONS = rf"""
WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, PHRASES.items()))}),
cut AS (
    SELECT doc_id, regexp_extract_all({_lower("text")}, '[^\x00-/:-`{{-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, place - 1 AS place, label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
    JOIN phrases ON word = split(phrase, ' ')[1] JOIN cut USING (doc_id)
    WHERE words[place : place + len(split(phrase, ' ')) - 1] = split(phrase, ' '))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM cut LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""
