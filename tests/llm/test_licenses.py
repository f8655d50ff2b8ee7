"""Test license detection against a brute-force comparison of blocks and templates."""

from random import Random

import pytest

from postpulse.llm import queries, queries_sql
from postpulse.llm.license_templates import TEMPLATES
from postpulse.llm.licenses import containment_join, scan_licenses
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = Random(4)
    templates = [rng.sample(range(30), size) for size in (1, 3, 5, 10, 10, 20, 30)]
    blocks = [(n, rng.sample(range(30), rng.randint(0, 30))) for n in range(300)]
    containment_scores = (
        (block_id, template_id, len({*tokens} & {*template}) / len(template))
        for block_id, tokens in blocks
        for template_id, template in enumerate(templates)
    )
    blocks_df = make_df(spark, "n INT, tokens ARRAY<INT>", blocks)
    joined_df = containment_join(blocks_df, templates, threshold)
    assert collect_rows(joined_df) == [
        row for row in containment_scores if row[2] >= threshold
    ]


def labels_by_id(findings_df):
    return {
        row.doc_id: {match.label for match in row.matches}
        for row in findings_df.collect()
    }


def test_detects_reworded_and_rewrapped_notice_at_any_offset(spark):
    notice = next(text for label, text in TEMPLATES if label == "bsd")
    edited_notice = notice.upper().replace("BINARY", "compiled").replace(" ", "\n * ")
    rows = [
        (n, "word " * n + edited_notice + " word" * 50) for n in [*range(130), 400_000]
    ]
    truncated_row = (-1, " ".join(notice.split()[:12]))
    actual = labels_by_id(scan_licenses(make_docs_df(spark, [*rows, truncated_row])))
    assert actual == {n: {"bsd"} for n, _ in rows} | {-1: set()}


def test_distinguishes_license_variants(spark):
    texts = [
        "CC BY-NC 4.0",
        "CC BY 4.0",
        "the GNU Lesser General Public License",
        "mit",
        "license",
    ]
    actual = labels_by_id(
        scan_licenses(make_docs_df(spark, enumerate(texts)).coalesce(1))
    )
    assert actual == {0: {"cc-by-nc"}, 1: {"cc-by"}, 2: {"lgpl"}, 3: set(), 4: set()}


def test_scan_reports_every_row_including_duplicates_and_edge_cases(spark):
    duplicate_row = (
        None,
        "Under the MIT_License; mit-license, General Public LICENSE. MIT licenseé",
    )
    rows = scan_licenses(
        make_docs_df(spark, [duplicate_row, duplicate_row, *enumerate(EDGE_CASE_TEXTS)])
    ).collect()
    licensed_rows = [row for row in rows if row.doc_id is None]
    assert (
        len(licensed_rows) == 2
        and licensed_rows[0] == licensed_rows[1]
        and licensed_rows[0].n_words == 11
    )
    assert list(map(tuple, licensed_rows[0].mentions)) == [
        (2, "mit"),
        (4, "mit"),
        (6, "gpl"),
    ]
    assert list(map(tuple, licensed_rows[0].matches)) == [(0, "mit", 1.0)]
    edge_case_rows = sorted(tuple(row) for row in rows if row.doc_id is not None)
    assert edge_case_rows == [
        (n, num_words, [], []) for n, num_words in enumerate([0, 0, 0, 1, 3, 3, 2, 1])
    ]


def test_empty_input_returns_no_findings(spark):
    assert collect_rows(scan_licenses(make_docs_df(spark, []))) == []


def test_license_findings_query_matches_reference_sql(spark, small_data):
    findings_df = queries.license_findings(spark, small_data)
    assert_matches_sql(
        findings_df.select(findings_df.columns[:6]),
        small_data,
        queries_sql.LICENSE_MENTIONS,
    )
    results = set(collect_rows(findings_df, "base_labels", "labels", "score"))
    assert {("", "", 0.0), ("", "cc-by-nc", 1.0), ("gpl", "gpl", 1.0)} <= results
    assert all(
        {*base.split(",")} <= {"", *labels.split(",")} for base, labels, _ in results
    )
