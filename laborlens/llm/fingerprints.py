"""Vectorised hashing of words and byte windows over the texts of an Arrow batch.

All texts of a slice are hashed at once: a running polynomial sum over the
bytes gives the hash of any stretch by one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Word boundaries by byte: white space only, or everything but letters, digits and non-ASCII bytes.
WHITE_SPACE = _SPACE
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: For ``bytes.translate``: A-Z in lower case, and a space for every ASCII character but letters and digits.
FOLD = bytes(0x20 if separator else b for b, separator in enumerate(NOT_ALPHANUMERIC)).lower()

_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z folded to a-z.
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of a slice in order: hash, first byte, end, and the row each row's words start at."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> _HALF)) * _ODD
    values = (values ^ (values >> _HALF)) * _ODD
    return values ^ (values >> _HALF)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and where each row begins (null: empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of at most ``limit`` text bytes, each with its bytes and row offsets."""
    content, offsets = utf8(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first), content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def running_sum(content: np.ndarray, fold_case: bool) -> np.ndarray:
    """Polynomial sums of all prefixes of the bytes."""
    up, _ = powers(len(content) + 1)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[content] * up[:-1], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches [start, end)."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(content: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of each row, with A-Z lower-cased for hashing."""
    inside = ~separators[content]
    cut = np.zeros(len(content) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))[:-1] if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = stretch_hashes(running_sum(content, fold_case=True), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` successive values; of all of them if there are fewer, none if there are none."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    up, _ = powers(size + 1)
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i : len(hashes) - size + 1 + i] * up[i + 1]
    return mix(total)
