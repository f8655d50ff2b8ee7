"""Helpers for declaring subcommands and their shared options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from postpulse.functions.times import DAY_FIRST_FORMAT
from postpulse.operators.matching import DEFAULT_LANGUAGE
from postpulse.sources.lookups import LookupFiles, LookupReleases

Option = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    name: str
    summary: str
    options: tuple[Option, ...]
    run: Runner


def command(*options: Option) -> Callable[[Runner], Command]:
    """Turn a function into a subcommand named after it, using its docstring as the help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


LANGUAGE_OPTION = optional_option(
    "--language", "the authors' profile language", default=DEFAULT_LANGUAGE
)
TIME_OPTIONS = (
    optional_option("--zone", "the time zone of the collector's clock", default="UTC"),
    optional_option(
        "--date-pattern",
        "how the collector prints posting times",
        default=DAY_FIRST_FORMAT,
    ),
)
LOOKUP_OPTIONS = (
    optional_option("--stop-words", "file with one stop word per line"),
    optional_option("--polarity", "Parquet lexicon of palavra, negativo, positivo"),
    optional_option(
        "--affect", "Parquet lexicon of palavra, valencia_media, alerta_media"
    ),
    optional_option(
        "--releases",
        "folder written by release-edits, in place of the three options above",
    ),
)


def resolve_lookup_source(
    spark: SparkSession, args: Namespace
) -> LookupFiles | LookupReleases:
    """Return the word list source selected by the `LOOKUP_OPTIONS` arguments."""
    paths = args.stop_words, args.polarity, args.affect
    if args.releases and not any(paths):
        return LookupReleases(spark, args.releases)
    if all(paths) and not args.releases:
        return LookupFiles(*paths)
    raise SystemExit(
        "Give either --releases, or all of --stop-words, --polarity and --affect."
    )
