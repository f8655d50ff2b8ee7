"""Parse, truncate and format timestamps independently of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


def parse_wire_time(text: Column | str) -> Column:
    """Parse `Mon Feb 26 00:00:07 +0000 2024`, ignoring the weekday; other formats return null."""
    return F.try_to_timestamp(F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy"))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def start_of_day(day: date, days_later: int = 0) -> Column:
    """Return midnight UTC as a constant, which allows predicate pushdown to the Parquet scan."""
    return F.timestamp_seconds(
        F.lit(((day - date(1970, 1, 1)).days + days_later) * DAY)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def to_local_timestamp(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert `timestamp` to local time in `zone`, as a `TIMESTAMP_NTZ`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def format_time(
    timestamp: Column, pattern: str = DAY_FIRST_FORMAT, zone: str = "UTC"
) -> Column:
    """Format `timestamp` as local time in `zone`, in English, using a Spark datetime pattern."""
    # `date_format` uses the session time zone and would shift times that fall in its DST gap.
    options = {"timestampNTZFormat": pattern, "locale": "en-US"}
    json_text = F.to_json(
        F.struct(to_local_timestamp(timestamp, zone).alias("time")), options
    )
    return F.get_json_object(json_text, "$.time")


def parse_time(
    text: Column | str, pattern: str = DAY_FIRST_FORMAT, zone: str = "UTC"
) -> Column:
    """Parse `format_time` output; null if invalid. Ambiguous times resolve to the earlier one."""
    text_with_zone = F.concat(text, F.lit(f" {zone}"))
    return F.try_to_timestamp(text_with_zone, F.lit(f"{pattern} VV"))


def format_weekday_first(timestamp: Column) -> Column:
    """Format `timestamp` like `Mon Feb 26 00:00:07 UTC 2024`."""
    day = utc_date(timestamp)
    utc_time = to_local_timestamp(period_start(timestamp, 1))
    return F.concat(
        F.date_format(day, "EEE MMM dd "),
        F.right(utc_time.cast("string"), F.lit(8)),
        F.date_format(day, " 'UTC' yyyy"),
    )
