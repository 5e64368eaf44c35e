"""Golomb-Rice coding of sorted integers: small gaps take few bits.

Each gap is split into a quotient in unary (that many 0 bits, then a 1) and a remainder of a fixed
number of bits; the parameter follows from the mean gap.
"""

from __future__ import annotations

import numpy as np

_HEAD = np.dtype([("values", "<u4"), ("unary_bytes", "<u4"), ("low_bits", "u1")])


def encode(values: np.ndarray) -> bytes:
    """Code sorted non-negative integers below 2**63."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    low_bits = int(max(1, gaps.mean()) * 0.69).bit_length() if len(gaps) else 0
    unary = np.zeros(int((gaps >> low_bits).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> low_bits) + 1) - 1] = 1
    unary = np.packbits(unary)
    low = np.packbits((gaps[:, None] >> np.arange(low_bits)) & 1)
    return np.array([(len(gaps), len(unary), low_bits)], _HEAD).tobytes() + unary.tobytes() + low.tobytes()


def decode(code: bytes) -> np.ndarray:
    n, unary_bytes, low_bits = map(int, np.frombuffer(code, _HEAD, 1)[0])
    unary = np.frombuffer(code, np.uint8, unary_bytes, _HEAD.itemsize)
    low = np.frombuffer(code, np.uint8, -1, _HEAD.itemsize + unary_bytes)
    ends = np.flatnonzero(np.unpackbits(unary))[:n]
    bits = np.unpackbits(low, count=n * low_bits).reshape(n, low_bits).astype(np.int64)
    gaps = ((np.diff(ends, prepend=-1) - 1) << low_bits) + bits @ (np.int64(1) << np.arange(low_bits))
    return np.cumsum(gaps)
