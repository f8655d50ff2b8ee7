"""Golomb-Rice coding of sorted integers.

Each delta is split into a fixed-width remainder and a unary quotient. With the width chosen from
the mean delta, n values spread over a range of n * m take about log2(m) + 1.5 bits each. All
remainders are stored before the quotients, so both encoding and decoding can be vectorized.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of non-negative 64-bit integers."""
    deltas = np.diff(values, prepend=0)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, count=width, bitorder="little")
    quotient_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(quotient_ends[-1], np.uint8)
    quotients[quotient_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER, len(values), width) + np.packbits(bits).tobytes()


def decode(payload: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :width] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(
        quotients << width | np.packbits(remainders, bitorder="little").view("<i8")
    )
