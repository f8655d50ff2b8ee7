"""Tests for text cleaning and tokenization. Corrupted inputs are synthetic."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.models.tokens import build_token_pipeline
from postpulse.operators.words import annotate_words, filter_stop_words
from postpulse.plans.shared_sql import DECODED_ENTITIES, ERASED_ENTITIES
from tests.builders import make_df, make_small_lookups
from tests.comparison import collect_rows

CLEANING_CASES = {
    "Ação É ÓTIMA": "acao e otima",
    "straße 1º": "strae 1",
    "a\xa0b": "ab",
    "d’água d'água": "dagua d'agua",
    "a≠b": "a=b",
    "&Aacute;gua": ";gua",
    "a&ccedil;&atilde;o": "ao",
    "hist&oacute;ria": "hist ria",
    "av&ocirc;": "av&ocirc;",
    "&Ouml;l": "ol",
    "&quot;oi&quot;": "oi",
    "&amp;lt;": "&lt;",
    "a&amp;nbsp;b": "a b",
    "&l&eacute;t;": "&lt;",
    "1 &lt; 2 e 3 &gt; 2": "1  2",
    "bom\ndia": "bomdia",
    'ver <a href="x">link</a> fim': "ver  fim",
    '<a href="x"><b>link</b></a>': "link",
    '<A HREF="x">link</A>': "link",
    '<\na href="x">link</a>': "",
    "": "",
    None: None,
}

FRAGMENTS = [entity for entity, _ in ERASED_ENTITIES + DECODED_ENTITIES] + [
    *"&;<> \n\t'aZéİß́​😀",
    *"amp lt quot nbsp &#233; &aelig; </a> <b> word".split(),
    '<a href="x">',
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=60
)


def apply_column_function(spark, column_fn, values):
    df = make_df(spark, "n INT, text STRING", enumerate(values))
    return [
        value
        for _, value in collect_rows(
            df.select("n", column_fn(F.col("text")).alias("out"))
        )
    ]


def reference_clean_text(value, decode):
    for entity, replacement in DECODED_ENTITIES if decode else ERASED_ENTITIES:
        value = value.replace(entity, replacement)
    value = "".join(c for c in value if not unicodedata.category(c).startswith("C"))
    value = re.sub("<[^>]*>", "", re.sub("<a [^>]+>[^<]*</a>", "", value))
    return (
        unicodedata.normalize("NFD", value).lower().encode("ascii", "ignore").decode()
    )


def test_clean_matches_known_cases(spark):
    assert apply_column_function(spark, text.clean, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


@pytest.mark.parametrize("decode", [False, True])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(values=texts)
def test_cleaning_matches_reference_implementation(spark, decode, values):
    values = values + [f"x{fragment}y" for fragment in FRAGMENTS]
    expected = [reference_clean_text(value, decode) for value in values]
    assert (
        apply_column_function(spark, lambda column: text.clean(column, decode), values)
        == expected
    )
    assert apply_column_function(
        spark, lambda column: text.clean_words(column, decode), values
    ) == [re.findall("[a-z']{3,}", value) for value in expected]


def test_ascii_folding_matches_nfd_decomposition_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = [
        "|".join(characters[n : n + 4096]) for n in range(0, len(characters), 4096)
    ]
    assert apply_column_function(spark, text.fold_ascii, chunks) == [
        unicodedata.normalize("NFD", chunk).lower().encode("ascii", "ignore").decode()
        for chunk in chunks
    ]


def test_long_text_is_cleaned_without_truncation(spark):
    (words,) = apply_column_function(
        spark, text.clean_words, ["<p>ação &amp; </p>" * 50_000 + "último"]
    )
    assert words == ["acao"] * 50_000 + ["ultimo"]


def test_unclosed_tags_and_links_take_linear_time(spark):
    values = ["<a " * 300_000, "<a " * 300_000 + ">x"]
    assert apply_column_function(spark, text.clean, values) == [values[0], "x"]


def test_tokenizer_splits_on_everything_except_letters_and_apostrophes(spark):
    (words,) = apply_column_function(
        spark, text.words, ["RT @ana_b: #Bom https://t.example/ab1cde d'agua"]
    )
    assert words == ["ana", "bom", "https", "example", "cde", "d'agua"]


@pytest.mark.parametrize("max_inline", [0, 100], ids=["joined", "inline"])
def test_stop_word_removal_preserves_order_and_duplicates(spark, max_inline):
    unique_rows = [
        (1, ["bom", "que", "zzz", "bom", "nao"]),
        (2, ["que"]),
        (3, []),
        (4, None),
    ]
    duplicate_rows = [(5, ["bom", None, "dia"])] * 2
    df = make_df(spark, "id INT, words ARRAY<STRING>", unique_rows + duplicate_rows)
    filtered_df = filter_stop_words(
        df, "words", make_small_lookups(spark).stop_words, max_inline
    )
    expected = [(1, ["bom", "zzz", "bom"]), (2, []), (3, []), (4, [])]
    assert collect_rows(filtered_df) == expected + [(5, ["bom", "dia"])] * 2


def test_token_pipeline_round_trips_through_save_and_load(spark, tmp_path):
    build_token_pipeline("the text", ["QUE"]).save(str(tmp_path / "stages"))
    df = make_df(spark, "`the text` STRING", [("Bom que péssimo",), (None,)])
    tokenized_df = PipelineModel.load(str(tmp_path / "stages")).transform(df)
    assert tokenized_df.columns == ["the text", "words", "filtered"]
    assert set(map(repr, collect_rows(tokenized_df, "words", "filtered"))) == {
        repr((["bom", "que", "ssimo"], ["bom", "ssimo"])),
        repr(([], [])),
    }


def test_default_stop_words_match_cleaned_text(spark):
    df = make_df(spark, "text STRING", [("voce nao tambem gostou",)])
    assert collect_rows(build_token_pipeline("text").transform(df), "filtered") == [
        (["gostou"],)
    ]


def test_annotate_words_preserves_input_columns_and_joins_all_lexicon_matches(spark):
    rows = [(1, "die casa"), (2, "que de"), (3, None)]
    df = make_df(spark, "`a.b` INT, `the words` STRING", rows)
    annotated_df = annotate_words(df, "the words", make_small_lookups(spark))
    assert annotated_df.columns[:3] == ["a.b", "the words", "palavra"]
    assert [row[2:] for row in collect_rows(annotated_df)] == [
        ("casa", None, None, None, None),
        ("die", 0, 0, 2.0, 6.5),
        ("die", 1, 0, 2.0, 6.5),
    ]


def test_annotate_words_rejects_column_name_collision(spark):
    df = make_df(spark, "text STRING, Palavra STRING", [])
    with pytest.raises(ValueError, match="Palavra"):
        annotate_words(df, "text", make_small_lookups(spark))
