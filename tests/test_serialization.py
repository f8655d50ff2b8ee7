"""Tests for Avro and JSON serialization of flat records. Corrupted inputs are synthetic."""

import io
import json
import struct
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.functions import avro
from postpulse.operators import records
from postpulse.plans import collection, steps
from postpulse.plans.collection_sql import PUBLISHED_RECORDS
from postpulse.plans.records import export_flat_json
from postpulse.plans.records_sql import FLAT_POSTS
from postpulse.schemas import FLAT_RECORD
from tests.builders import make_df, make_post, make_posts_df, make_user
from tests.comparison import collect_rows, run_sql

COORDINATE_COLUMNS = ("coordenada_latitude", "coordenada_longitude")
ALL_TYPES_SCHEMA = {
    "type": "record",
    "name": "sample",
    "fields": [
        {"name": "a", "type": "long"},
        {"name": "b", "type": "int"},
        {"name": "c", "type": "string"},
        {"name": "d", "type": "double"},
        {"name": "e", "type": ["string", "null"]},
        {"name": "f", "type": ["null", "string"]},
    ],
}
BOUNDARY_ROWS = [
    (300, -1, "é", 1.5, None, None),
    (2**63 - 1, 2**31 - 1, "", -0.0, "", "😀"),
    (-(2**63), -(2**31), "x" * 20_000, float("inf"), "\x00", ""),
    (0, 64, "y" * 64, 5e-324, "z" * 63, None),
]
parametrize_datasets = pytest.mark.parametrize("tables", ["small_data", "awkward_data"])


def read_datum(datum, schema):
    """Decode exactly one record per the Avro specification, or return None if malformed."""
    buffer = io.BytesIO(datum or b"")

    def read_bytes(count):
        if not 0 <= count <= len(buffer.getvalue()) - buffer.tell():
            raise ValueError
        return buffer.read(count)

    def read_zigzag_varint(bits):
        value = 0
        for shift in range(0, bits, 7):
            (byte,) = read_bytes(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80 and value < 2**bits:
                return (value >> 1) ^ -(value & 1)
        raise ValueError

    def read_field(avro_type):
        if isinstance(avro_type, list):
            return read_field(dict(enumerate(avro_type))[read_zigzag_varint(64)])
        readers = {
            "null": lambda: None,
            "int": lambda: read_zigzag_varint(32),
            "long": lambda: read_zigzag_varint(64),
            "double": lambda: struct.unpack("<d", read_bytes(8))[0],
            "string": lambda: read_bytes(read_zigzag_varint(64)).decode(),
        }
        return readers[avro_type]()

    try:
        record = {
            field["name"]: read_field(field["type"]) for field in schema["fields"]
        }
    except (ValueError, KeyError):
        return None
    return None if buffer.read() else record


def encode_rows(spark, rows):
    df = make_df(spark, avro.schema_to_ddl(ALL_TYPES_SCHEMA), rows).coalesce(1)
    return (
        df.select(avro.encode(F.struct("*"), ALL_TYPES_SCHEMA)).toArrow()[0].to_pylist()
    )


def records_equal(actual, expected):
    return sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_encode_matches_known_bytes(spark):
    (datum,) = encode_rows(spark, BOUNDARY_ROWS[:1])
    assert datum == bytes.fromhex("d804 01 04c3a9 000000000000f83f 02 00")


def test_encoded_bytes_round_trip_through_java_avro(spark):
    java_avro = spark._jvm.org.apache.avro
    schema = java_avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    for row, datum in zip(
        BOUNDARY_ROWS, encode_rows(spark, BOUNDARY_ROWS), strict=True
    ):
        decoder = java_avro.io.DecoderFactory.get().binaryDecoder(datum, None)
        record = java_avro.generic.GenericDatumReader(schema).read(None, decoder)
        assert (record.get("a"), record.get("b"), str(record.get("c"))) == row[:3]
        output_stream = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = java_avro.io.EncoderFactory.get().directBinaryEncoder(
            output_stream, None
        )
        java_avro.generic.GenericDatumWriter(schema).write(record, encoder)
        assert bytes(output_stream.toByteArray()) == datum


def test_encode_returns_null_when_required_field_is_null(spark):
    rows = [(None, 1, "c", 1.0, None, None), (1, 1, None, 1.0, None, None)]
    assert encode_rows(spark, rows) == [None, None]


def test_decode_matches_reference_decoder_on_fuzzed_input(spark):
    rng = Random(5)
    valid_datums = encode_rows(
        spark, [(*row[:2], row[2][:70], *row[3:]) for row in BOUNDARY_ROWS]
    )

    def corrupt(datum):
        offset = rng.randrange(len(datum) + 1)
        inserted = rng.choice([b"", b"\x00", b"\x80", b"\xff" * 9, rng.randbytes(1)])
        return datum[:offset] + inserted + datum[offset + rng.choice([0, 1, 1, 500]) :]

    datums = [
        None,
        b"",
        *valid_datums,
        *(corrupt(rng.choice(valid_datums)) for _ in range(5_000)),
    ]
    df = make_df(spark, "n INT, datum BINARY", enumerate(datums))
    decoded = collect_rows(
        df.select("n", avro.decode(F.col("datum"), ALL_TYPES_SCHEMA).alias("record"))
    )
    assert [repr(record) for _, record in decoded] == [
        repr(read_datum(datum, ALL_TYPES_SCHEMA)) for datum in datums
    ]


def test_batch_of_null_and_empty_datums_decodes_to_nulls(spark):
    df = make_df(spark, "datum BINARY", [(None,), (b"",)])
    assert collect_rows(df.select(avro.decode(F.col("datum"), ALL_TYPES_SCHEMA))) == [
        (None,),
        (None,),
    ]


@parametrize_datasets
def test_published_values_decode_to_flat_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published = collect_rows(collection.avro_publisher(spark, data_dir))
    assert {(topic, key) for _, topic, key, _ in published} == {("posts", None)}
    decoded = [
        {**read_datum(bytes.fromhex(value), FLAT_RECORD), "message_id": message_id}
        for message_id, _, _, value in published
    ]
    assert records_equal(decoded, run_sql(data_dir, PUBLISHED_RECORDS).to_pylist())


@parametrize_datasets
def test_encoded_archive_decodes_to_flat_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    encoded_rows = collect_rows(steps.avro_datums(spark, data_dir))
    decoded = [
        read_datum(bytes.fromhex(value), FLAT_RECORD) for _, value in encoded_rows
    ]
    assert records_equal(decoded, run_sql(data_dir, FLAT_POSTS).to_pylist())


def test_consume_avro_topic_matches_reference_decoder(spark, small_data):
    expected = []
    for row in pq.read_table(f"{small_data}/topic_records.parquet").to_pylist():
        record = read_datum(row["datum"], FLAT_RECORD)
        fields = record or dict.fromkeys(records.FLAT_COLUMNS)
        expected.append(
            {"record_id": row["record_id"], "valid": bool(record), **fields}
        )
    assert {row["valid"] for row in expected} == {True, False}
    consumed_df = collection.consume_avro_topic(spark, small_data)
    assert records_equal(consumed_df.toArrow().to_pylist(), expected)


@parametrize_datasets
def test_json_lines_parse_to_flat_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parsed = []
    for post_id, line in collect_rows(export_flat_json(spark, data_dir)):
        record = json.loads(line, parse_constant=pytest.fail)
        assert record["id"] == post_id and not {"\n", "\r"} & set(line)
        non_finite_columns = (
            name
            for name in COORDINATE_COLUMNS
            if record[name] in ("NaN", "Infinity", "-Infinity")
        )
        parsed.append(
            record | {name: float(record[name]) for name in non_finite_columns}
        )
    assert records_equal(parsed, run_sql(data_dir, FLAT_POSTS).to_pylist())


def test_only_non_finite_coordinates_serialize_as_json_strings(spark):
    points = [[float("inf"), float("-inf")], [float("nan"), 1e-7]]
    rows = [
        make_post(n, coordinates={"coordinates": point})
        for n, point in enumerate(points)
    ]
    lines = collect_rows(
        records.to_flat_records(make_posts_df(spark, rows)).select(
            records.to_flat_json()
        )
    )
    coordinates = [
        [json.loads(line)[name] for name in COORDINATE_COLUMNS] for (line,) in lines
    ]
    assert coordinates == [["-Infinity", "Infinity"], [1e-7, "NaN"]]


def test_rejected_records_list_invalid_fields(spark):
    posts_df = make_posts_df(
        spark,
        [
            make_post(1),
            make_post(2, None, user=make_user(1, friends_count=2**31)),
            make_post(3, tags=["a", None]),
        ],
    )
    assert collect_rows(
        records.filter_invalid_records(records.to_flat_records(posts_df)),
        "id",
        "faults",
    ) == [(2, "text,user_friends_count")]
    assert collect_rows(
        records.filter_invalid_records(records.to_summary_records(posts_df)),
        "id",
        "faults",
    ) == [
        (2, "text"),
        (3, "entities.hashtags"),
    ]
