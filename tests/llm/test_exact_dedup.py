"""Test exact deduplication against grouping the texts directly."""

import hashlib
from collections import Counter
from random import Random

import pytest

from postpulse.llm import queries, queries_sql
from postpulse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_candidates,
    mark_exact_duplicates,
)
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
)

LONG_TEXT = "long " * 500_000


def sha256(text):
    return hashlib.sha256(text.encode())


@pytest.mark.parametrize(
    "spare_bits", [0, 10], ids=["colliding fingerprints", "sparse"]
)
def test_duplicate_groups_match_grouping_by_text(spark, spare_bits):
    rng = Random(7)
    texts = [
        rng.choice(["Hot", "hot", f"Text {rng.randrange(200)}"]) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "é é é",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "a",
    ]
    rows = [
        *enumerate(texts),
        (0, "own"),
        (999, "twice"),
        (999, "twice"),
        (None, "a"),
        (None, "z"),
    ]
    marked_df = mark_exact_duplicates(
        make_docs_df(spark, rows), spare_bits=spare_bits, rows_per_task=30
    )
    digests = [(doc_id, sha256(ascii_lower(text)).hexdigest()) for doc_id, text in rows]
    expected = Counter()
    for doc_id, digest in digests:
        group_ids = [
            other_id for other_id, other_digest in digests if other_digest == digest
        ]
        canonical_id = max(
            group_ids, key=lambda other_id: -1 if other_id is None else other_id
        )
        expected[
            doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest
        ] += 1
    assert Counter(collect_rows(marked_df)) == expected


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(n, sha256(str(n % 20_000)).digest()) for n in range(20_010)]
    candidates = {
        n
        for (n,) in collect_rows(
            find_duplicate_candidates(make_df(spark, "id INT, digest BINARY", rows))
        )
    }
    assert {*range(10), *range(20_000, 20_010)} <= candidates and len(
        candidates
    ) < 20 + 60


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_docs_df(spark, [*rows, (1, "d"), (6, "e")])
    expected = [(None, "c"), (1, "d"), (2, "A"), (3, "b"), (5, ""), (6, "e")]
    assert collect_rows(drop_exact_duplicates(docs_df)) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert collect_rows(mark_exact_duplicates(make_docs_df(spark, []))) == []


def test_exact_copies_query_matches_reference_sql(spark, small_data):
    marked_df = queries.exact_copies(spark, small_data)
    assert_matches_sql(marked_df, small_data, queries_sql.EXACT_DUPLICATES)
