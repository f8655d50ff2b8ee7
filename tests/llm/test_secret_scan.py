"""Tests for the secret scanner and its scan ledger. All credentials are fake."""

import hashlib
import re
from collections import Counter

from postpulse.llm import queries
from postpulse.llm.secret_rules import FORMAT_RULES, SecretRule
from postpulse.llm.secret_scan import read_ledger, scan_history
from tests.comparison import collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_texts_by_id,
    write_table,
)

VERSIONS_SCHEMA = "path STRING, version INT, text STRING"
PIN = SecretRule("pin", r"pin \d+")
CODE = SecretRule("code", r"code \d+")
SYNTHETIC_TEXTS = [
    '😀é PassWord\' : "abcdef" token=short',
    "token:token:abcdefgh api_key=" + "0f" * 12,
    "AKIA" + "X" * 15 + " xAKIA" + "0" * 30,
    "\u017fecret=abcdefgh to\u212aen=abcdefgh",
    "a" * 23 + " " * 2_000_000 + "b" * 24,
]
FAKE_SECRETS_BY_TYPE = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-made-up-for-a-test",
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_password": "://ana:made-up@",
}


def find_generic_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": (
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        "access": (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        "hex": (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_reference_regex_scan(spark, small_data, tmp_path):
    texts = [
        *read_texts_by_id(small_data).values(),
        *SYNTHETIC_TEXTS * 2,
        *EDGE_CASE_TEXTS,
        *FAKE_SECRETS_BY_TYPE.values(),
    ]
    write_table(tmp_path, "documents", DOCS_SCHEMA, enumerate(texts))
    rows = collect_rows(queries.secret_findings(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected_spans = find_generic_secret_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        kind_counts = Counter(kind for kind, _, _ in expected_spans)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert spans == serialized_spans or text in FAKE_SECRETS_BY_TYPE.values()
    expected_format_spans = [
        f"{kind}:0:{len(text)}" for kind, text in FAKE_SECRETS_BY_TYPE.items()
    ]
    assert [row[-1] for row in rows[-len(FORMAT_RULES) :]] == expected_format_spans


def test_each_blob_is_scanned_once_per_rule_version(spark, tmp_path):
    def scan(rows, *rules):
        findings_df = scan_history(
            make_docs_df(spark, rows, VERSIONS_SCHEMA), str(tmp_path), rules=rules
        )
        return Counter(
            (r.path, r.version, *map(tuple, r.findings)) for r in findings_df.collect()
        )

    def count_scanned_pairs():
        pairs = collect_rows(
            read_ledger(spark, str(tmp_path)).selectExpr("blob", "explode(rules)")
        )
        assert len(pairs) == len(set(pairs))
        return len(pairs)

    assert not scan([], PIN) and count_scanned_pairs() == 0
    history = [("a", 1, "pin 12"), ("a", 2, "code 3"), ("b", 1, "pin 12")]
    history += [(None, None, None)] * 2
    pin_span = ("pin", 0, 6)
    code_span = ("code", 0, 6)
    initial_findings = {
        ("a", 1, pin_span): 1,
        ("a", 2, code_span): 1,
        ("b", 1, pin_span): 1,
        (None, None): 2,
    }
    assert (
        scan(history, PIN, CODE) == initial_findings and count_scanned_pairs() == 3 * 2
    )

    history += [("c", 3, "pin 12"), ("a", 3, "clean")]
    assert scan(history, PIN, CODE) == initial_findings | {
        ("c", 3, pin_span): 1,
        ("a", 3): 1,
    }
    assert count_scanned_pairs() == 4 * 2

    updated_findings = scan(history[:2], PIN._replace(pattern=r"pin \d"), CODE)
    assert updated_findings == {("a", 1, ("pin", 0, 5)): 1, ("a", 2, code_span): 1}
    assert count_scanned_pairs() == 4 * 2 + 2
