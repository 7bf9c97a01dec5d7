"""Words, lines and hashes of text columns, computed over whole Arrow buffers with numpy.

Texts are treated as UTF-8 bytes; null is the empty text.  A batch is cut into
pieces of about ``PIECE_BYTES`` so that temporary arrays stay small however many
rows Spark puts into a batch.  Hashes are polynomials modulo 2**64: prefix sums
over a piece give the hash of any span with two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C13)  # odd and 3 modulo 8, so that powers repeat late
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Piece(NamedTuple):
    """Neighbouring rows of a batch: rows ``first`` to ``first + len(offsets) - 2``."""

    first: int
    data: np.ndarray  # uint8, all texts end to end
    offsets: np.ndarray  # int64, where each text begins, then the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``size`` bytes; a longer text is a piece by itself."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Piece(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values(lower: bool = False, seed: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE + np.uint64(seed))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    key = "inverse" if inverse else "base"
    if key not in _powers or len(_powers[key]) < n:
        step = np.full(max(n, PIECE_BYTES + 1), pow(int(BASE), -1, 1 << 64) if inverse else int(BASE), np.uint64)
        step[0] = 1
        _powers[key] = np.cumprod(step, dtype=np.uint64)
    return _powers[key][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial of 64-bit values, for ``span_hash``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the values behind ``sums``; equal spans have equal hashes wherever they lie."""
    n = len(sums)
    return mix((sums[ends] - sums[starts]) * powers(n, inverse=True)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # of the piece
    first: np.ndarray  # index of each row's first word, then the number of words


def words(piece: Piece) -> Words:
    """Maximal runs of bytes other than ASCII white space; none crosses a text's end."""
    inside = np.zeros(len(piece.data) + 1, bool)
    inside[:-1] = ~IS_SPACE[piece.data]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.offsets] = True
    before = np.zeros(len(piece.data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    first = np.searchsorted(starts, piece.offsets)
    return Words(starts, ends, np.repeat(np.arange(piece.rows), np.diff(first)), first)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def shingle_hash(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` neighbouring values; those that would pass the end are left out."""
    n = max(0, len(word_hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + word_hashes[k:k + n]
    return mix(total)
