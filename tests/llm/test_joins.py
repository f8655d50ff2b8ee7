"""Test semi and anti joins on document ID, with ID lists below and above the broadcast limit."""

from functools import partial

import pytest

from postpulse.llm import joins
from postpulse.operators.joins import look_up
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_docs_df


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["filtered", "broadcast"])
def test_semi_and_anti_joins_preserve_full_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(
        joins, "look_up", partial(look_up, broadcast_rows=broadcast_rows)
    )
    matched = [(None, "a"), (1, None), (2, "b"), (2, "b")]
    unmatched = [(0, ""), (3, "c"), (3, "c")]
    docs_df = make_docs_df(spark, matched + unmatched)
    ids_df = make_df(spark, "id BIGINT", zip([None, 1, 2, 9]))
    for join_fn, expected in (
        (joins.with_ids, matched),
        (joins.without_ids, unmatched),
    ):
        result_df = join_fn(docs_df, "doc_id", ids_df)
        assert result_df.columns == docs_df.columns
        assert collect_rows(result_df) == [
            (*row, *CONFLICTING_COLUMNS) for row in expected
        ]
