"""Test the pipeline on a synthetic corpus with a known case injected for each stage."""

from random import Random

import pytest

import corpus_pipeline
from postpulse.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    write_table,
)

CLEAN, JUNK = set(range(60)), set(range(60, 90))
COPIED, NEAR_COPY, LEAK = 0, 101, 102


@pytest.fixture
def tables(spark, tmp_path):
    rng = Random(14)
    texts = {n: generate_text(rng, 150) for n in CLEAN}
    texts |= {n: generate_text(rng, 150).replace(" ", "### ") for n in JUNK}
    texts |= {60: None, 61: "", 62: " "}
    item = generate_text(rng, 30)
    injected_rows = [
        (100, texts[COPIED].replace("a", "A", 1)),
        (NEAR_COPY, apply_random_edits(rng, texts[1], 1)),
        (LEAK, f"{generate_text(rng, 100)} {item} {generate_text(rng, 20)}"),
        (103, generate_text(rng, 100_000)),
        (None, generate_text(rng, 150)),
        (2, texts[2]),
    ]
    make_docs_df(spark, [*texts.items(), *injected_rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(n, int(n in CLEAN)) for n in texts]
    write_table(
        tmp_path, "labels", "doc_id BIGINT, quality INT", [*labels, (103, None)]
    )
    write_table(
        tmp_path, "benchmark", "item_id BIGINT, text STRING", [(1, item), (2, None)]
    )
    return str(tmp_path)


def test_each_stage_removes_expected_rows_from_previous_stage_output(
    spark, tables, monkeypatch
):
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(session, docs_df, data_dir):
            assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
            assert set(collect_rows(docs_df.drop("doc_id", "text"))) == {
                CONFLICTING_COLUMNS
            }
            stage_input_ids.append(
                {doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")}
            )
            return stage(session, docs_df, data_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = collect_rows(corpus_pipeline.run(spark, tables), "doc_id", "round_trip")
    removed_ids = [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ]
    assert removed_ids == [JUNK, {COPIED}, {NEAR_COPY}, {LEAK}]
    assert rows == [(n, True) for n in [None, *sorted(CLEAN - {COPIED}), 100, 103]]


def test_every_stage_handles_empty_input(spark, tables):
    docs_df = make_docs_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tables))
    assert docs_df.count() == 0 and docs_df.columns[-3:] == [
        "ids",
        "n_tokens",
        "round_trip",
    ]
