"""Words of whole text columns as 64-bit numbers, without a Python loop over words.

A word is a longest run of bytes other than ASCII white space (0x20, 0x09-0x0D).
Words and word windows are named by polynomial (Rabin-Karp) hashes modulo 2**64
over randomly coded bytes. Two different windows share a hash with a chance of
about 2**-64 per pair: of a trillion windows, about one in 40 million meets a
clash. Equal windows always share theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_BLOCK = 1 << 20  # bytes hashed at a time: bounds the 8-byte working arrays
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def scrambled(x: np.ndarray) -> np.ndarray:
    """An invertible mix of 64-bit numbers: close inputs give unrelated outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_CODES = scrambled(np.arange(1, 257))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_CODES = BYTE_CODES[LOWER]


def _steps(n: int, step: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _steps(_BLOCK, _BYTE_STEP)
_DOWN = _steps(_BLOCK, pow(_BYTE_STEP, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte polynomial's first n powers and their inverses."""
    return (_UP[:n], _DOWN[:n]) if n <= _BLOCK else (_steps(n, _BYTE_STEP), _steps(n, pow(_BYTE_STEP, -1, 1 << 64)))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next free one from 256."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(free)) for b in range(256)]


class Words(NamedTuple):
    """All words of a column, in order: their hash, row, and byte range in ``data``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of each row's text in ``data``, and the end of the last


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each row begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text_col: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, to bound what working arrays take."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            after = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, side="right")))
            yield batch.slice(at, after - at)
            at = after


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES, mixed: bool = True) -> np.ndarray:
    """A hash of each byte range; ranges are in order and do not overlap.

    Unless ``mixed``, it is the plain polynomial, which ``powers`` also give for overlapping ranges.
    """
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        a, n = starts[i], int(ends[j - 1] - starts[i])
        up = _UP[:n] if n <= _BLOCK else _steps(n, _BYTE_STEP)
        total = np.cumsum(codes[data[a:a + n]] * up, dtype=np.uint64)
        before = np.where(starts[i:j] > a, total[starts[i:j] - a - 1], np.uint64(0))
        hashes[i:j] = (total[ends[i:j] - a - 1] - before) * _DOWN[starts[i:j] - a]
        i = j
    return scrambled(hashes) if mixed else hashes


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and hash the words of every row; ``lower`` compares A-Z as a-z."""
    data, offsets = utf8(column)
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = offsets[:-1] < offsets[1:]  # a row begins and ends words of its own
    first[offsets[:-1][filled]] = word[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = word[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = (np.searchsorted(offsets, starts, side="right") - 1).astype(np.int32)

    hashes = hash_ranges(data, starts, ends, _LOWER_CODES if lower else BYTE_CODES)
    return Words(hashes, rows, starts, ends, data, offsets)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words within one row, and the number of each one's first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total *= _WORD_STEP
        total += words.hashes[i:i + n]
    at = np.flatnonzero(words.rows[:n] == words.rows[length - 1:])
    return scrambled(total[at]), at
