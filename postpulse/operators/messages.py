"""Parse raw stream lines and classify them as posts, control notices or invalid records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from postpulse.operators.columns import prune_schema, with_column_once
from postpulse.schemas import NOTICE_FIELDS, POST_FIELDS, USER

NOTICE_KINDS = tuple(NOTICE_FIELDS)
REPORTED_NOTICE_KINDS = ("delete", "limit", "scrub_geo", "warning")
INVALID_KINDS = ("unknown", "malformed")
ALL_POST_FIELDS = tuple(POST_FIELDS)

# Keys of the JSON envelope around a payload. They are random, so no payload can close or reopen it.
_LIST, _END = (f"_{uuid.uuid4().hex[:16]}" for _ in range(2))

_MESSAGE_FIELDS = {
    "id": "BIGINT",
    **POST_FIELDS,
    # A STRING field would also accept a number or an object.
    "text": "VARIANT",
    # Widen counts so that values beyond 32 bits are not parsed as null.
    "user": USER.replace(" INT", " BIGINT"),
    **NOTICE_FIELDS,
    _END: "BOOLEAN",
}
_FIELDS_WITH_ARRAYS = ("coordinates", "entities")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_messages(
    lines: DataFrame, post_fields: Sequence[str] = ALL_POST_FIELDS
) -> DataFrame:
    """Parse `payload`, adding `kind` and a typed `message`. Invalid input never fails the job.

    A line is `malformed` unless it is exactly one JSON object. It is a `status` if it has an
    integer `id` and a string `text`, a notice if it has an object under a notice key, and `unknown`
    otherwise. A field or element of the wrong type is parsed as null without affecting the others.

    Besides `id` and `text`, a post has only `post_fields`, such as `lang` or `user.id`. The parser
    skips the other fields, which halves its cost.
    """
    # from_json ignores anything after the first value. Wrapping the payload in an array that must
    # end with a sentinel turns trailing text into a syntax error.
    wrapped = F.concat(
        F.lit(f'{{"{_LIST}":['), "payload", F.lit(f',{{"{_END}":true}}]}}')
    )
    full_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {ddl}" for name, ddl in _MESSAGE_FIELDS.items())
    )
    pruned_schema = prune_schema(
        full_schema, ["id", "text", *post_fields, *NOTICE_KINDS, _END]
    )
    envelope = StructType().add(_LIST, ArrayType(pruned_schema)).add("fault", "string")
    parsed = with_column_once(
        lines, "parsed", F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)
    )

    record = F.get(f"parsed.{_LIST}", 0)
    message = record.withField("text", record["text"].cast("string")).dropFields(_END)
    for field in pruned_schema:
        if field.name in _FIELDS_WITH_ARRAYS:
            message = message.withField(
                field.name, _repair_arrays(record[field.name], field)
            )
    return parsed.select(
        *lines.columns,
        _classify_message(record).alias("kind"),
        message.alias("message"),
    )


def extract_statuses(messages: DataFrame) -> DataFrame:
    """Extract posts from parsed messages, keeping `message_id` and `received_at`."""
    posts = messages.filter(F.col("kind") == "status")
    return posts.select("message_id", "received_at", "message.*").drop(*NOTICE_KINDS)


def deliveries(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the posts in the post archive schema."""
    return to_archive_schema(extract_statuses(parse_messages(lines)))


def to_archive_schema(posts: DataFrame) -> DataFrame:
    """Add `user_id` and cast `user` to match the post archive schema."""
    return posts.withColumns(
        {"user_id": F.col("user.id"), "user": F.col("user").try_cast(USER)}
    )


def extract_control_notices(messages: DataFrame) -> DataFrame:
    """Extract deletion, limit, geo-scrub and stall notices into one flat DataFrame."""

    def get_field(kind: str, path: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(f"message.{kind}.{path}"))

    user_id = F.coalesce(
        get_field("delete", "status.user_id"), get_field("scrub_geo", "user_id")
    )
    return messages.filter(F.col("kind").isin(*REPORTED_NOTICE_KINDS)).select(
        "message_id",
        "received_at",
        "kind",
        get_field("delete", "status.id").alias("status_id"),
        user_id.alias("user_id"),
        get_field("scrub_geo", "up_to_status_id").alias("up_to_status_id"),
        get_field("limit", "track").alias("limit_track"),
        get_field("warning", "code").alias("warning_code"),
        get_field("warning", "message").alias("warning_message"),
        get_field("warning", "percent_full").alias("percent_full"),
    )


def _classify_message(record: Column) -> Column:
    # A corrupt record has either a type mismatch or a syntax error that the parser read past.
    # Re-parsing those few lines with a schema that has no payload fields isolates syntax errors.
    syntax_error = F.from_json(
        "parsed.fault", f"{_END} INT, fault STRING", _STRICT_JSON_OPTIONS
    )["fault"]
    is_well_formed = (
        (F.array_size(f"parsed.{_LIST}") == 2)
        & record.isNotNull()
        & F.get(f"parsed.{_LIST}", 1)[_END]
        & syntax_error.isNull()
    )
    is_status = record["id"].isNotNull() & (
        F.schema_of_variant(record["text"]) == "STRING"
    )
    kind = F.when(~is_well_formed.eqNullSafe(True), "malformed").when(
        is_status, "status"
    )
    for notice in NOTICE_KINDS:
        kind = kind.when(record[notice].isNotNull(), notice)
    return kind.otherwise("unknown")


def _repair_arrays(struct: Column, field: StructField) -> Column:
    repaired = struct
    for child in field.dataType:
        if isinstance(child.dataType, ArrayType):
            recovered = _parse_array_leniently(
                f"{field.name}.{child.name}", child.dataType.elementType
            )
            repaired = repaired.withField(
                child.name, F.coalesce(struct[child.name], recovered)
            )
    return repaired


def _parse_array_leniently(path: str, element_type: DataType) -> Column:
    """Parse an array with nulls for mistyped elements; the typed parse nulls the whole array."""
    variant = F.try_parse_json("parsed.fault")
    values = F.try_variant_get(variant, f"$.{_LIST}[0].{path}", "ARRAY<VARIANT>")
    return F.transform(values, lambda value: _try_cast_variant(value, element_type))


def _try_cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value.cast(data_type)
    if not isinstance(data_type, StructType):
        return F.to_json(value).try_cast(data_type)
    fields = (
        _try_cast_variant(
            F.try_variant_get(value, f"$.{f.name}", "VARIANT"), f.dataType
        ).alias(f.name)
        for f in data_type
    )
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.struct(*fields))
