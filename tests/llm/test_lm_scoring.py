"""Test language model scores against their textbook definitions."""

import math
import zlib
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from postpulse.llm import queries
from postpulse.llm.lm_scoring import context_tree_scores, unigram_scores
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    generate_text,
    read_texts_by_id,
)


def extract_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for index in range(depth, len(padded)):
        bits = f"{padded[index]:08b}"
        yield from (
            (bits[:n], padded[index - depth : index][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events, depth):
    """Recursively compute the exact context tree weighting probability of (context, bit) pairs."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not depth:
        return kt_estimate
    children = (
        [(context[1:], bit) for context, bit in events if context[0] == previous_byte]
        for previous_byte in {context[0] for context, _ in events}
    )
    return (
        kt_estimate
        + math.prod(weighted_probability(child, depth - 1) for child in children)
    ) / 2


def code_length(text, train_events, depth):
    bits = 0
    for (prefix, context, bit), count in Counter(
        extract_bit_contexts(text, depth)
    ).items():
        tree_events = [event[1:] for event in train_events if event[0] == prefix]
        joint_probability = weighted_probability([*tree_events, (context, bit)], depth)
        bits -= count * math.log2(
            joint_probability / weighted_probability(tree_events, depth)
        )
    return bits


@pytest.mark.parametrize(("depth", "common_terms"), [(2, 0), (4, 20)])
def test_context_tree_scores_match_recursive_definition(spark, depth, common_terms):
    train_texts = [
        "Banana bandana",
        "banana banana",
        "",
        None,
        generate_text(Random(1), 4),
    ]
    texts = [*train_texts, "a Bandana", *EDGE_CASE_TEXTS]
    scores_df = context_tree_scores(
        make_docs_df(spark, enumerate(texts)),
        F.col("doc_id") < len(train_texts),
        depth=depth,
        common_terms=common_terms,
    )
    train_events = [
        event for text in train_texts for event in extract_bit_contexts(text, depth)
    ]
    for text, (_, num_bytes, bits_per_byte, log10_prob) in zip(
        texts, collect_rows(scores_df), strict=True
    ):
        bits = code_length(text, train_events, depth)
        assert num_bytes == len((text or "").encode()) + 1
        assert (bits_per_byte, log10_prob) == pytest.approx(
            (bits / num_bytes, -bits * math.log10(2)), rel=1e-9
        )


def test_untrained_trees_score_uniformly_and_aggregate_rows_by_id(spark):
    rows = [(1, "ab"), (1, "ab"), (None, "c"), (None, None), (2, "long " * 700_000)]
    scores_df = context_tree_scores(
        make_docs_df(spark, rows), F.lit(None).cast("boolean")
    )
    assert collect_rows(scores_df, "doc_id", "n_bytes", "bits_per_byte") == [
        (None, 3, 8.0),
        (1, 6, 8.0),
        (2, 3_500_001, 8.0),
    ]


def test_unigram_scores_match_hand_computed_values(spark):
    docs_df = make_docs_df(
        spark, [(1, "A a\tÉ"), (2, None), (3, "a é " + "x" * 99), (4, " ")]
    )
    scores = collect_rows(unigram_scores(docs_df, F.col("doc_id") < 3, common_terms=2))
    # Five training tokens, three distinct: `a` twice, `É` once and the end token twice.
    logp_twice, logp_once, logp_unseen = (
        math.log10((count + 0.1) / 5.4) for count in (2, 1, 0)
    )
    assert [row[:4] for row in scores] == [
        (1, 4, 4, 5),
        (2, 1, 1, 5),
        (3, 4, 2, 5),
        (4, 1, 1, 5),
    ]
    expected = [
        3 * logp_twice + logp_once,
        logp_twice,
        2 * logp_twice + 2 * logp_unseen,
        logp_twice,
    ]
    assert [row[4] for row in scores] == pytest.approx(expected)


@pytest.mark.parametrize("score", [context_tree_scores, unigram_scores])
def test_empty_input_returns_no_scores(spark, score):
    assert collect_rows(score(make_docs_df(spark, []), F.lit(True))) == []


def test_language_model_scores_query_trains_on_ninety_percent_split(spark, small_data):
    texts = read_texts_by_id(small_data)
    tokens = {
        n: [*ascii_lower(text).encode().split(), "end"] for n, text in texts.items()
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    train_counts = Counter(
        token for n in texts.keys() - held_out_ids for token in tokens[n]
    )
    total = train_counts.total()
    denominator = total + 0.1 * (len(train_counts) + 1)
    rows = collect_rows(queries.language_model_scores(spark, small_data))
    assert [row[:5] for row in rows] == [
        (
            n,
            n in held_out_ids,
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
            total,
        )
        for n, doc_tokens in sorted(tokens.items())
    ]
    baseline_scores = [
        sum(math.log10((train_counts[t] + 0.1) / denominator) for t in tokens[row[0]])
        for row in rows
    ]
    assert [row[5] for row in rows] == pytest.approx(baseline_scores, rel=1e-9)
    held_out_rows = [row for row in rows if row[1]]
    assert (
        sum(row[7] * row[8] for row in held_out_rows)
        / sum(row[7] for row in held_out_rows)
        < 2.6
    )
