"""Encode and decode flat records as raw Avro binary (no header or schema id).

Spark's own `to_avro` lives in a package that PySpark does not ship, and its `from_avro` accepts
trailing bytes and invalid UTF-8. These two functions process Arrow batches one field at a time, so
no Python code runs per row. Fields may be `int`, `long`, `double`, `string`, or a union of one of
those with `null`.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_BITS = {"int": 32, "long": 64}


def encode(record: Column, schema: dict) -> Column:
    """Encode a struct with the schema's fields. Return null if a non-nullable field is null."""

    @F.arrow_udf("binary")
    def avro_encode(records: pa.Array) -> pa.Array:
        parts = [
            _encode_field(records.field(f["name"]), f["type"]) for f in schema["fields"]
        ]
        return pc.binary_join_element_wise(*parts, b"")

    return avro_encode(record)


def decode(datum: Column, schema: dict) -> Column:
    """Decode `datum` to a struct. Return null unless it is exactly one well-formed record."""
    types = {
        field["name"]: _get_non_null_type(field["type"]) for field in schema["fields"]
    }
    raw_types = {
        name: "binary" if dtype == "string" else dtype for name, dtype in types.items()
    }

    @F.arrow_udf(", ".join(f"`{name}` {dtype}" for name, dtype in raw_types.items()))
    def avro_decode(data: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(data)
        columns = [decoder.read(field["type"]) for field in schema["fields"]]
        return pa.StructArray.from_arrays(
            columns, list(types), mask=pa.array(~decoder.at_end())
        )

    raw = avro_decode(datum)
    is_valid = raw.isNotNull()
    for name in (name for name, dtype in types.items() if dtype == "string"):
        is_valid &= F.coalesce(F.is_valid_utf8(raw[name].cast("string")), F.lit(True))
    return F.when(
        is_valid, F.struct(*(raw[n].cast(dtype).alias(n) for n, dtype in types.items()))
    )


def schema_to_ddl(schema: dict) -> str:
    """Convert an Avro schema to a Spark DDL string."""
    return ", ".join(
        f"`{f['name']}` {_get_non_null_type(f['type'])}" for f in schema["fields"]
    )


def _get_non_null_type(avro_type: str | list[str]) -> str:
    return (
        avro_type
        if isinstance(avro_type, str)
        else next(t for t in avro_type if t != "null")
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    """Encode integers as zigzag varints: seven bits per byte, least significant first."""
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    remaining = zigzag[:, None] >> shifts
    octets = np.where(remaining > 0x7F, remaining | 0x80, remaining).astype(np.uint8)
    write_mask = (remaining > 0) | (shifts == 0)
    return _build_binary_array(octets[write_mask], write_mask.sum(axis=1))


def _encode_field(values: pa.Array, avro_type: str | list[str]) -> pa.Array:
    if not isinstance(avro_type, str):
        value_type = _get_non_null_type(avro_type)
        branch = pc.if_else(
            values.is_valid(), avro_type.index(value_type), avro_type.index("null")
        )
        payload = _encode_field(values, value_type).fill_null(b"")
        return pc.binary_join_element_wise(
            _encode_varints(branch.to_numpy()), payload, b""
        )
    if avro_type == "string":
        lengths = _encode_varints(pc.binary_length(values).fill_null(0).to_numpy())
        return pc.binary_join_element_wise(lengths, values.cast(pa.binary()), b"")
    numbers = values.fill_null(0).to_numpy()
    if avro_type == "double":
        encoded = _build_binary_array(
            numbers.astype("<f8").view(np.uint8), np.full(len(numbers), 8)
        )
    else:
        encoded = _encode_varints(numbers)
    return pc.if_else(values.is_valid(), encoded, None)


class _BatchDecoder:
    """Vectorized decoder with one read position per datum. Each datum stops at its first error."""

    def __init__(self, data: pa.Array):
        data = data.cast(pa.large_binary()).fill_null(b"")
        _, offsets, octets = data.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            data.offset : data.offset + len(data) + 1
        ]
        self._octets = np.frombuffer(octets or b"", np.uint8)
        self._position = offsets[:-1].copy()
        self._end = offsets[1:]
        self._sound = np.ones(len(data), bool)

    def at_end(self) -> np.ndarray:
        """Return a mask of the rows decoded without errors or trailing bytes."""
        return self._sound & (self._position == self._end)

    def read(
        self, avro_type: str | list[str], mask: np.ndarray | bool = True
    ) -> pa.Array:
        """Read the next field of the rows selected by `mask`; other rows get a placeholder."""
        mask = self._sound & mask
        if not isinstance(avro_type, str):
            branch = self._varint(mask, _INTEGER_BITS["long"])
            self._sound &= (branch >= 0) & (branch < len(avro_type))
            has_value = branch != avro_type.index("null")
            return pc.if_else(
                has_value, self.read(_get_non_null_type(avro_type), has_value), None
            )
        if avro_type == "string":
            return _build_binary_array(
                *self._take(self._varint(mask, _INTEGER_BITS["long"]))
            )
        if avro_type == "double":
            octets, lengths = self._take(mask * 8)
            values = np.zeros(len(mask))
            values[lengths > 0] = octets.view("<f8")
            return pa.array(values)
        return pa.array(
            self._varint(mask, _INTEGER_BITS[avro_type]).astype(
                f"int{_INTEGER_BITS[avro_type]}"
            )
        )

    def _take(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._sound &= (lengths >= 0) & (lengths <= self._end - self._position)
        lengths = np.where(self._sound, lengths, 0)
        shift = self._position - (np.cumsum(lengths) - lengths)
        self._position += lengths
        return (
            self._octets[np.repeat(shift, lengths) + np.arange(lengths.sum())],
            lengths,
        )

    def _varint(self, mask: np.ndarray, bits: int) -> np.ndarray:
        zigzag = np.zeros(len(mask), np.uint64)
        active_rows = np.flatnonzero(mask)
        for shift in range(0, bits, 7):
            self._sound[active_rows] = (
                self._position[active_rows] < self._end[active_rows]
            )
            active_rows = active_rows[self._sound[active_rows]]
            octet = self._octets[self._position[active_rows]].astype(np.uint64)
            self._position[active_rows] += 1
            zigzag[active_rows] |= (octet & 0x7F) << shift
            if bits - shift < 7:
                self._sound[active_rows] = octet >> (bits - shift) == 0
            active_rows = active_rows[octet > 0x7F]
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
