"""Spark ML preprocessing stages for tokenization and stop-word removal."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame

from postpulse.functions.text import MIN_WORD_LENGTH, WORD_CHARACTER
from postpulse.operators.columns import quoted

# Stop words are serialized with the pipeline stage, so the list size must be bounded.
MAX_STAGE_STOP_WORDS = 100_000


def build_token_pipeline(
    text_column: str, stop_words: Sequence[str] | None = None
) -> PipelineModel:
    """Build a pipeline that adds `words` (all tokens) and `filtered` (stop words removed).

    Both columns preserve order and duplicates. Tokenization matches
    `postpulse.functions.text.words` exactly, and the stages can be saved with the downstream
    model. The stop words default to `portuguese_stop_words`.
    """
    lower_sql = f"SELECT *, lower(coalesce({quoted(text_column)}, '')) AS _lowered FROM __THIS__"
    stop_list = portuguese_stop_words() if stop_words is None else stop_words
    return PipelineModel(
        [
            SQLTransformer(statement=lower_sql),
            RegexTokenizer(
                inputCol="_lowered",
                outputCol="words",
                pattern=f"{WORD_CHARACTER}+",
                gaps=False,
                minTokenLength=MIN_WORD_LENGTH,
                toLowercase=False,
            ),
            StopWordsRemover(
                inputCol="words",
                outputCol="filtered",
                stopWords=sorted({word.lower() for word in stop_list}),
                caseSensitive=True,
                locale="en_US",
            ),
            SQLTransformer(statement="SELECT * EXCEPT (_lowered) FROM __THIS__"),
        ]
    )


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Collect a stop-word DataFrame into a list for `build_token_pipeline`."""
    rows = stop_words.select("word").take(MAX_STAGE_STOP_WORDS + 1)
    if len(rows) > MAX_STAGE_STOP_WORDS:
        raise ValueError(
            "Too many stop words for a model stage; use without_stop_words instead."
        )
    return [row.word for row in rows]


def portuguese_stop_words() -> list[str]:
    """Return Spark's Portuguese stop words with accents stripped, to match cleaned text."""
    defaults = StopWordsRemover.loadDefaultStopWords("portuguese")
    return [
        unicodedata.normalize("NFD", w).encode("ascii", "ignore").decode()
        for w in defaults
    ]
