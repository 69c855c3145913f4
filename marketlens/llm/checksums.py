"""CRC-32 of many spans of bytes at once, as numpy arrays."""

from __future__ import annotations

import zlib

import numpy as np

_POLYNOMIAL = np.uint32(0xEDB88320)
_ONES = np.uint32(0xFFFFFFFF)
#: Longer spans are few; each is read on its own.
_LONG = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ _POLYNOMIAL, table >> 1)
    return table


_TABLE = _byte_table()


def _next(state: np.ndarray, byte) -> np.ndarray:
    return _TABLE[(state ^ byte) & 255] ^ state >> 8


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by what it does to each of their four bytes."""
    return tables[0][state & 255] ^ tables[1][state >> 8 & 255] ^ tables[2][state >> 16 & 255] ^ tables[3][state >> 24]


#: What 1, 2, 4, 8, ... zero bytes do to a checksum's register.
_ZEROS = [np.stack([_next(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), np.uint32(0)) for k in range(4)])]
for _ in range(40):
    _ZEROS.append(_apply(_ZEROS[-1], _ZEROS[-1]))


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _LONG + 1), kind="stable")
    starts, sizes = starts[order], sizes[order]
    found, long = np.full(len(order), _ONES), int((sizes > _LONG).sum())
    for k in range(int(sizes[long:].max(initial=0))):
        more = int(np.searchsorted(-sizes[long:], -k)) + long  # spans with over k bytes
        found[long:more] = _next(found[long:more], data[starts[long:more] + k])
    found ^= _ONES
    for i in range(long):
        found[i] = zlib.crc32(data[starts[i] : starts[i] + sizes[i]])
    result = np.empty_like(found)
    result[order] = found
    return result


def joined_crcs(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts in a row from those of both and the bytes of the second."""
    for k in range(int(sizes.max(initial=0)).bit_length()):
        first = np.where(sizes >> k & 1, _apply(_ZEROS[k], first), first)
    return first ^ second
