"""Stretches of words that repeat with a fixed period, found and collapsed.

A run is a stretch in which words ``period`` apart are equal and that no neighbouring word
extends. A run of at least four periods covers four neighbouring multiples of its period, so
only grid points whose word returns three times in a row are candidates. How far a candidate
reaches on both sides is a question for the longest common extension of two positions, which
a grammar of the text answers exactly.

The grammar comes from recompression: blocks of one repeated symbol become one symbol, then
neighbouring pairs do, in turn, until little is left. What becomes a symbol depends on the
neighbouring symbols only, so equal stretches get equal symbols wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .word_ids import ragged
from .words import Words, scrambled, slices, split_words

MIN_WORDS = 6
MIN_PERIODS = 4
_GRID = 1 << 20  # grid points looked at together
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_ROUND = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


class Level(NamedTuple):
    """A sequence of symbols, the symbol above each, and where the symbols above begin; ``blocks``: those are blocks, not pairs."""

    symbols: np.ndarray
    above: np.ndarray
    begins: np.ndarray
    blocks: bool


def _level(symbols: np.ndarray, begin: np.ndarray, blocks: bool) -> Level:
    return Level(symbols, np.cumsum(begin) - 1, np.r_[np.flatnonzero(begin), len(symbols)], blocks)


class Grammar:
    """Answers how far two suffixes of a sequence agree. Its last symbol must occur only once."""

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.levels = symbols, []
        turn = 0
        while len(symbols) > 1:
            begin = np.r_[True, symbols[1:] != symbols[:-1]]
            if not begin.all():
                level = _level(symbols, begin, True)
                self.levels.append(level)
                first, sizes = level.begins[:-1], np.diff(level.begins)
                symbols = np.where(sizes > 1, scrambled(symbols[first] + sizes.astype(np.uint64) * _ROUND), symbols[first])
            # A coin per symbol deals them to two sides; a left one and a right one after it make a pair.
            turn += 1
            left = (scrambled(symbols + np.array([turn], np.uint64) * _ROUND) & np.uint64(1)).astype(bool)
            second = np.r_[False, left[:-1] & ~left[1:]]
            if second.any():
                level = _level(symbols, ~second, False)
                self.levels.append(level)
                first, sizes = level.begins[:-1], np.diff(level.begins)
                after = symbols[np.minimum(first + 1, len(symbols) - 1)]
                symbols = np.where(sizes > 1, scrambled(symbols[first] * _PAIR + after), symbols[first])

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on agree; the two differ."""
        x, y, came = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        active = np.flatnonzero(self.symbols[a] == self.symbols[b])
        # Up, while the symbols agree: those that do not both begin a symbol above are left behind first.
        for height, level in enumerate(self.levels):
            p, q = x[active], y[active]
            up, uq = level.above[p], level.above[q]
            inside = (level.begins[up] != p) | (level.begins[uq] != q)
            over, under = level.begins[up + 1] - p, level.begins[uq + 1] - q
            step = inside * (np.minimum(over, under) if level.blocks else 1)
            p, q = p + step, q + step
            goes = ~inside | (over == under) | (not level.blocks)
            x[active], y[active], came[active] = np.where(goes, level.above[p], p), np.where(goes, level.above[q], q), height + goes
            # On the level above, unequal symbols end the way up.
            active = active[goes]
            if height + 1 < len(self.levels):
                symbols = self.levels[height + 1].symbols
                active = active[symbols[x[active]] == symbols[y[active]]]
        # Down, through the symbols in which the first difference lies.
        for height in range(len(self.levels) - 1, -1, -1):
            level, at = self.levels[height], np.flatnonzero(came > height)
            p, q = level.begins[x[at]], level.begins[y[at]]
            same = level.symbols[p] == level.symbols[q]
            step = np.minimum(level.begins[x[at] + 1] - p, level.begins[y[at] + 1] - q) if level.blocks else 1
            x[at], y[at] = p + same * step, q + same * step
        return x - a


def candidates(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, period) of all grid points whose word returns after one, two and three periods in the same row."""
    sizes = np.diff(begins)
    most = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    rows = np.repeat(np.arange(len(sizes)), most)
    periods = ragged(np.ones(len(sizes), np.int64), most)
    points = (sizes[rows] - 1) // periods - MIN_PERIODS + 2
    ends, words, found = np.cumsum(points), [], []
    i = 0
    while i < len(rows):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - points[i] + _GRID, side="right")))
        period = np.repeat(periods[i:j], points[i:j])
        at = np.repeat(begins[rows[i:j]], points[i:j]) + period * ragged(np.zeros(j - i, np.int64), points[i:j])
        for times in range(1, MIN_PERIODS):
            hit = hashes[at] == hashes[at + times * period]
            at, period = at[hit], period[hit]
        words.append(at)
        found.append(period)
        i = j
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *words]), np.concatenate([none, *found])


def find_runs(words: Words, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last, smallest period) of all runs, in order; words are numbered through all rows."""
    begins = np.r_[0, np.cumsum(np.bincount(words.rows, minlength=n_rows))]
    at, period = candidates(words.hashes, begins)
    if not len(at):
        return at, at, period
    # Only rows with candidates are compressed; a mark that occurs nowhere else stands before and after each.
    row = words.rows[at]
    held = np.unique(row)
    sizes = np.diff(begins)[held]
    places = np.cumsum(sizes + 1) - sizes
    text = scrambled(np.arange(int(sizes.sum()) + len(held) + 1, dtype=np.uint64) + (_PAIR >> np.uint64(1)))
    text[ragged(places, sizes)] = words.hashes[ragged(begins[held], sizes)]
    shift = places - begins[held]
    a = at + shift[np.searchsorted(held, row)]
    b = a + period
    after = Grammar(text).extension(a, b)
    before = Grammar(text[::-1].copy()).extension(len(text) - a, len(text) - b)
    start, end = at - before, at + period + after
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # A run is also found at multiples of its period: the smallest is its own.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    own = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find the runs of every text and leave each one's first period only.

    A run has at least six words and four periods. Returns the input columns with the
    words that stay, joined by single spaces, as the text, and ``n_words``, ``n_dropped``
    and ``runs``: first word (from 0), words and smallest period of each, by start, then
    period. A word goes if any run holds it after that run's first period. Columns of these
    names are replaced. A null text stays null; it and empty texts have no words and no runs.
    """
    kept = docs.drop("n_words", "n_dropped", "runs")
    fields = kept.schema.fields
    schema = T.StructType([*fields, *T._parse_datatype_string(f"n_words long, n_dropped long, runs {RUNS}").fields])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 4 << 20):
            words = split_words(batch[text_col])
            counted = np.bincount(words.rows, minlength=len(batch)).astype(np.int64)
            begins = np.r_[0, np.cumsum(counted)]
            start, end, period = find_runs(words, len(batch))
            edge = np.zeros(len(words.rows) + 1, np.int32)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, end, -1)
            stays = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
            # Each kept word with a space after it; the last of a row gives its space up.
            sizes = words.ends[stays] - words.starts[stays] + 1
            data = np.full(int(sizes.sum()), 0x20, np.uint8)
            ends = np.cumsum(sizes)
            data[ragged(ends - sizes, sizes - 1)] = words.data[ragged(words.starts[stays], sizes - 1)]
            left = np.bincount(words.rows[stays], minlength=len(batch)).astype(np.int64)
            filled = left > 0
            inner = np.ones(len(data), bool)
            inner[ends[np.cumsum(left)[filled] - 1] - 1] = False
            length = np.bincount(words.rows[stays], sizes, minlength=len(batch)).astype(np.int64) - filled
            text = pa.LargeStringArray.from_buffers(
                len(batch), pa.py_buffer(np.r_[0, np.cumsum(length)].astype(np.int64)), pa.py_buffer(data[inner].tobytes()))
            text = pc.if_else(batch[text_col].is_null(), pa.scalar(None, pa.large_string()), text).cast(batch.schema.field(text_col).type)
            row = words.rows[start]
            runs = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=len(batch)))], pa.int32()),
                pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - begins[row], end - start, period)], ["start", "length", "period"]))
            own = {name: batch[name] for name in batch.schema.names} | {
                text_col: text, "n_words": pa.array(counted), "n_dropped": pa.array(counted - left), "runs": runs}
            yield pa.RecordBatch.from_arrays(list(own.values()), names=list(own))

    return kept.mapInArrow(collapse, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equals the first. Null for an empty array."""
    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, r: F.when(
        best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how many runs, the strongest one, and digests of all runs and of the collapsed text."""
    collapsed = collapse_runs(docs.select(id_col, text_col), text_col)
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.withColumn("best", strongest_run(F.col("runs"))).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"), best.length.alias("length"), best.period.alias("period"),
        F.floor(1000 * best.length / best.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("collapsed_sha256"))
