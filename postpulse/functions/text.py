"""Strip markup, normalize text to lowercase ASCII and split it into words."""

from __future__ import annotations

import re
import unicodedata
from html.entities import codepoint2name
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import evaluate_once

# Java tests an enumerated character class with one table lookup, which is faster than a range.
WORD_CHARACTER = f"[{ascii_lowercase}']"
MIN_WORD_LENGTH = 3

# Marks a removed entity until ASCII folding deletes it, so that the text on either side cannot
# combine into another entity or a tag.
_PLACEHOLDER = "\N{REPLACEMENT CHARACTER}"
_NON_ASCII_PATTERN = r"[^\x00-\x7f]+"

# HTML entity patterns and their replacements, applied in order. Accent entities are removed
# rather than decoded, irregular cases included, so that new word tables stay comparable with
# historical ones.
_ENTITY_REMOVAL_RULES = (
    ("&Aacute", _PLACEHOLDER),
    ("&(?:oacute|Ograve|Uacute|ugrave);", " " + _PLACEHOLDER),
    ("&Ugrave;", "  " + _PLACEHOLDER),
    ("&Ouml;", "o"),
    (
        "&(?:(?!ocirc)[AEIOUaeiou](?:acute|circ|grave|uml)"
        "|[Aa]ring|[AaOoNn]tilde|[Oo]slash|[Cc]cedil|AElig|aeli|ETH|eth);",
        _PLACEHOLDER,
    ),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&amp;", "&"),
    ("&quot;", ""),
    ("&(?:reg|copy|Yacute|yacute|THORN|thorn|szlig);", _PLACEHOLDER),
    ("&nbsp;", " "),
)


def _fold_to_ascii(character: str) -> str:
    return unicodedata.normalize("NFD", character).encode("ascii", "ignore").decode()


def _build_entity_pattern(with_base_letter: bool) -> str:
    letters = [
        chr(codepoint) for codepoint in range(0xC0, 0x100) if chr(codepoint).isalpha()
    ]
    selected = [
        letter for letter in letters if bool(_fold_to_ascii(letter)) == with_base_letter
    ]
    return "|".join(codepoint2name[ord(letter)] for letter in selected)


# An accented letter's entity name starts with its base letter, which is all that folding keeps.
_ENTITY_DECODING_RULES = (
    (
        f"&(?=(?:{_build_entity_pattern(with_base_letter=True)});)(.)[a-z]+;",
        "$1" + _PLACEHOLDER,
    ),
    (f"&(?:{_build_entity_pattern(with_base_letter=False)});", _PLACEHOLDER),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&amp;", "&"),
    ("&quot;", ""),
    ("&reg;", ""),
    ("&copy;", ""),
    ("&nbsp;", " "),
)

# Spark has no Unicode normalization, so folding translates each character whose decomposition
# contains an ASCII character. There are none from U+2300 onward.
_TO_ASCII = {
    old: new.lower() for old in map(chr, range(0x2300)) if (new := _fold_to_ascii(old))
}
# Later steps share the same pass: drop control characters and map non-word characters to spaces.
_TO_PRINTABLE = {
    old: new if new.isprintable() else "" for old, new in _TO_ASCII.items()
}
_TO_WORDS = {
    old: re.sub(f"(?!{WORD_CHARACTER}).", " ", new)
    for old, new in _TO_PRINTABLE.items()
}


def replace_entities(text: Column, decode: bool = False) -> Column:
    """Replace named HTML entities. With `decode`, accent entities keep their base letter."""
    for pattern, replacement in (
        _ENTITY_DECODING_RULES if decode else _ENTITY_REMOVAL_RULES
    ):
        is_literal = re.fullmatch(r"&\w+;?", pattern)
        replace = F.replace if is_literal else F.regexp_replace
        text = replace(text, F.lit(pattern), F.lit(replacement))
    return text


def strip_controls(text: Column) -> Column:
    """Remove Unicode category C characters. This includes line breaks, so lines are joined."""
    return F.regexp_replace(text, r"\p{C}+", "")


def strip_anchors(text: Column) -> Column:
    """Remove lowercase `<a>` elements without nested tags, including their text."""
    return _remove_matches(text, "<a [^>]+>[^<]*</a>", unfinished="<a [^>]*")


def strip_tags(text: Column) -> Column:
    """Remove all `<...>` tags, keeping the text between them."""
    return _remove_matches(text, "<[^>]*>", unfinished="<[^>]*")


def fold_ascii(text: Column) -> Column:
    """Strip accents, convert to lowercase and remove any remaining non-ASCII characters."""
    return _fold(text, _TO_ASCII)


def clean(text: Column, decode_entities: bool = False) -> Column:
    """Replace entities, remove control characters, links and tags, then fold to lowercase ASCII.

    Whitespace is not trimmed or collapsed.
    """
    return _fold(_strip_markup(text, decode_entities), _TO_PRINTABLE)


def words(text: Column) -> Column:
    """Extract lowercased sequences of three or more ASCII letters or apostrophes, in order."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{WORD_CHARACTER}{{{MIN_WORD_LENGTH},}}"), 0
    )


def clean_words(text: Column, decode_entities: bool = False) -> Column:
    """Return the same array as `words(clean(text))`, avoiding regex matching for most texts."""
    tokens = F.split(_fold(_strip_markup(text, decode_entities), _TO_WORDS), " ")
    return F.filter(tokens, lambda token: F.octet_length(token) >= MIN_WORD_LENGTH)


def _strip_markup(text: Column, decode_entities: bool) -> Column:
    """Strip markup if present. Most posts skip this, so callers remove control characters later."""
    has_markup = text.contains("&") | text.contains("<")
    stripped = strip_tags(
        strip_anchors(strip_controls(replace_entities(text, decode_entities)))
    )
    return F.when(has_markup, stripped).otherwise(text)


def _remove_matches(text: Column, pattern: str, unfinished: str) -> Column:
    """Remove matches of `pattern`, skipping `unfinished` ones to avoid quadratic rescanning."""
    # The lookahead avoids trying both alternatives at characters other than `<`.
    return F.regexp_replace(text, f"(?=<)(?:{pattern}|({unfinished}))", "$1")


def _fold(text: Column, char_map: dict[str, str]) -> Column:
    """Translate with `char_map` (an empty value deletes), then remove non-ASCII characters."""
    replaced = {old: new for old, new in char_map.items() if new and new != old}
    deleted = [old for old, new in char_map.items() if not new]

    def strip_non_ascii(translated: Column) -> Column:
        is_ascii = F.octet_length(translated) == F.length(translated)
        return F.when(is_ascii, translated).otherwise(
            F.regexp_replace(translated, _NON_ASCII_PATTERN, "")
        )

    from_chars = "".join([*replaced, *deleted])
    to_chars = "".join(replaced.values())
    return evaluate_once(F.translate(text, from_chars, to_chars), strip_non_ascii)
