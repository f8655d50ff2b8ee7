"""Test token attribution against offsets from a reference tokenizer with the same vocabulary."""

from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import queries
from postpulse.llm.token_counts import (
    PARAGRAPH_END,
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields_with_spans,
)
from tests.comparison import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_texts_by_id,
)

DOCS_WITH_SPANS_SCHEMA = (
    f"{DOCS_SCHEMA}, spans ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
)


@pytest.fixture(scope="module")
def ranks_path():
    return queries.get_tokenizer_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def allocate_token_to_sections(token_span, sections, rule):
    overlaps = {
        i: min(token_span[1], end) - max(token_span[0], start)
        for i, (_, start, end) in enumerate(sections)
    }
    candidates = {i: overlap for i, overlap in overlaps.items() if overlap > 0}
    if rule == "split" or not candidates:
        return {
            i: overlap / sum(candidates.values()) for i, overlap in candidates.items()
        }
    section_by_rule = {
        "first": min(candidates),
        "last": max(candidates),
        "most": max(candidates, key=candidates.get),
    }
    return {i: i == section_by_rule[rule] for i in candidates}


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_reference(spark, ranks_path, token_spans, rule):
    rng, rows = Random(12), []
    texts = [
        f"{generate_text(rng, 6)} <|endoftext|> understanding 😀漢" for _ in range(40)
    ] + EDGE_CASE_TEXTS
    for doc_id, text in enumerate(texts):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=25))
        spans = [
            (str(start), start, end)
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, spans))
    counts_df = count_tokens(
        make_docs_df(spark, rows, DOCS_WITH_SPANS_SCHEMA),
        ranks_path,
        F.col("spans"),
        rule,
    )
    for (_, text, spans), row in zip(
        rows, counts_df.orderBy("doc_id").collect(), strict=True
    ):
        allocations = [
            allocate_token_to_sections(token_span, spans, rule)
            for token_span in token_spans(text)
        ]
        assert row.n_tokens == len(
            allocations
        ) and row.n_unattributed == allocations.count({})
        assert row.n_crossing == sum(len(allocation) > 1 for allocation in allocations)
        expected = [
            sum(allocation.get(i, 0) for allocation in allocations)
            for i in range(len(spans))
        ]
        assert [section.tokens for section in row.sections] == pytest.approx(expected)


def test_normalizes_unsorted_overlapping_and_null_spans(spark, ranks_path):
    spans = [
        ("late", 3, 99),
        ("early", -5, 7),
        None,
        ("open", 2, None),
        ("inside", 4, 6),
    ]
    rows = [(1, "one two three", spans), (2, "one", None)]
    counts_df = count_tokens(
        make_docs_df(spark, rows, DOCS_WITH_SPANS_SCHEMA), ranks_path, F.col("spans")
    )
    first, second = counts_df.orderBy("doc_id").collect()
    non_empty_sections = [
        tuple(section) for section in first.sections if section.end > section.start
    ]
    assert (
        non_empty_sections == [("early", 0, 7, 2), ("late", 7, 13, 1)]
        and len(first.sections) == 5
    )
    assert (second.sections, second.n_unattributed) == ([], 1)


def test_counts_tokens_per_field_in_concatenated_text(spark, ranks_path):
    text, spans = concat_fields_with_spans(["title", "note", "body"])
    docs_df = make_docs_df(
        spark, [("Two words", None, "one")], "title STRING, note STRING, body STRING"
    )
    (row,) = count_tokens(docs_df.withColumn("text", text), ranks_path, spans).collect()
    assert [(s.name, s.tokens) for s in row.sections] == [
        ("title", 2),
        ("note", 0),
        ("body", 1),
    ]
    assert row.n_tokens == 3 + row.n_unattributed


def test_handles_duplicate_null_large_and_empty_inputs(spark, ranks_path):
    rows = [(None, "a\n\nb"), (None, "a\n\nb"), (1, None), (2, " " * 1_100_000 + "a")]
    counts_df = count_tokens(make_docs_df(spark, rows), ranks_path, PARAGRAPH_END)
    assert set(CONFLICTING_COLUMNS) < set(counts_df.columns)
    assert collect_rows(counts_df, "doc_id", "sections.tokens") == [
        *[(None, [3, 1])] * 2,
        (1, []),
        (2, [1_100_000]),
    ]
    assert collect_rows(count_tokens(make_docs_df(spark, []), ranks_path)) == []


def test_sentence_token_counts_sum_to_document_total(spark, small_data, token_spans):
    counts_df = queries.sentence_token_counts(spark, small_data)
    texts = read_texts_by_id(small_data)
    rows = collect_rows(counts_df, "doc_id", "n_tokens", "sections.tokens")
    assert [row[:2] for row in rows] == [
        (doc_id, len(token_spans(texts[doc_id]))) for doc_id in sorted(texts)
    ]
    assert all(total == sum(sentence_counts) for _, total, sentence_counts in rows)
