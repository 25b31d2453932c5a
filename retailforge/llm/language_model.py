"""Score texts with a byte model trained on the corpus: prediction by partial matching.

A text is read as its words with one mark before, between and behind them. Every byte is
predicted from the up to seven bytes before it, those of earlier words included. The mark
is a space, or a byte that stands for the text's kind, such as its language. A byte unseen after the longest context is predicted from
the next shorter one, at the price of an escape, and so on; symbols that the longer
context had offered no longer count there.

A byte with its seven predecessors is one 64-bit number, last predecessor first. Sorted,
these numbers are a trie of contexts from short to long, so each part of the corpus-wide
exchange holds whole branches and scores them by sums over neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.parquet import read_table
from .exchange import Question, ask_corpus, in_chunks
from .words import LOWER, Words, scrambled, slices, split_words

ORDER = 7
SMOOTHING = 0.1
CHUNK_BYTES = 8 << 20
BLOCK = 2 << 20  # bytes predicted at once
SPACE, END = 0x20, 0x0A
ESCAPE = 0.5  # what each distinct symbol of a context leaves to unseen ones (method D)
_END_WORD = scrambled(np.array([END]))  # in place of a hash


def inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    edge = np.zeros(size + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8) > 0


def byte_contexts(words: Words, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The predictions of all texts, block by block: (row, predecessors and byte as one number).

    Marks are predicted as spaces, but for the first, which is given. Each text closes with an end.
    """
    length = words.ends - words.starts
    sizes = np.bincount(words.rows, length + 1, minlength=len(marks)).astype(np.int64) + ORDER + 2
    ends = np.cumsum(sizes)
    begins = ends - sizes  # of seven zeros, so that no text sees the one before
    starts = np.cumsum(length + 1) - length - 1 + (ORDER + 2) * words.rows.astype(np.int64) + ORDER + 1
    text = np.repeat(marks.astype(np.uint8), sizes)
    word = inside(starts, starts + length, len(text))
    text[word] = LOWER[words.data[inside(words.starts, words.ends, len(words.data))]]
    byte = np.where(word, text, np.uint8(SPACE))
    byte[ends - 1] = END
    text[(begins[:, None] + np.arange(ORDER)).ravel()] = 0
    predicted = ~inside(begins, begins + ORDER + 1, len(text))
    before = np.ndarray(len(text) - ORDER - 1, "<u8", text, strides=(1,))  # the eight bytes before each
    for at in range(ORDER + 1, len(text), BLOCK):
        span = slice(at, at + BLOCK)
        own = predicted[span]
        keys = before[at - ORDER - 1:at - ORDER - 1 + BLOCK] & ~np.uint64(255) | byte[span]
        a, b = np.searchsorted(ends, [at, at + len(own) - 1], side="right")
        rows = np.repeat(np.arange(a, b + 1, dtype=np.int32), np.diff(np.minimum(ends[a:b + 1], at + len(own)), prepend=at))
        yield rows[own], keys[own]


def count_contexts(words: Words, marks: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct predictions, sorted, and how often training texts have each."""
    def tally(found: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
        distinct, times = np.unique(found, return_counts=True)
        return distinct, (weight * times).astype(np.int32)

    # A block's arrays are gone before the blocks are merged.
    tallies = [tally(found[train[rows] == own], int(own)) for rows, found in byte_contexts(words, marks) for own in (True, False)]
    keys, counts = (np.concatenate(x) for x in zip(*tallies, strict=True))
    del tallies
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


def byte_pairs(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other byte: 256 by 256 counts, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in slices(batches, "text"):
            words, marks = split_words(batch["text"], lower=True), batch["mark"].to_numpy()
            text = LOWER[words.data].astype(np.int32)
            inner = np.ones(len(text), bool)
            inner[words.ends - 1] = False
            edge = np.zeros(len(text) + 1, np.int8)
            edge[words.starts] += 1
            edge[words.ends] -= 1
            inner &= np.cumsum(edge[:-1], dtype=np.int8) > 0
            inner = np.flatnonzero(inner)
            for codes in (text[inner] * 256 + text[inner + 1], marks[words.rows] * 256 + text[words.starts],
                          text[words.ends - 1] * 256 + SPACE, marks * 256 + END):
                total += np.bincount(codes, minlength=65536)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["pair", "n"])

    table = np.zeros(65536, np.int64)
    for row in docs.select("text", "mark").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    return table.reshape(256, 256)


def log_chances(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each byte after its predecessors.

    ``keys``: distinct and sorted, with all keys that share their last two predecessors;
    ``counts``: how often training text has each; ``pairs``: from ``byte_pairs``. Every
    distinct symbol of a context gives ``ESCAPE`` of its count to the chance of an escape.
    """
    symbol, last = (keys & np.uint64(255)).astype(np.int64), (keys >> np.uint64(56)).astype(np.int64)
    result, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    offered = np.zeros(len(keys))  # symbols the longer context has seen, per key
    longer: tuple[np.ndarray, ...] | None = None

    def settle(count: np.ndarray, total: np.ndarray, distinct: np.ndarray, excluded: np.ndarray) -> None:
        fresh = distinct - offered
        room = total - excluded
        hit = open_ & (count > 0)
        result[hit] += np.log10((count[hit] - ESCAPE) / room[hit])
        open_[hit] = False
        missed = open_ & (fresh > 0)
        result[missed] += np.log10(ESCAPE * fresh[missed] / room[missed])

    def excluded_by(count: np.ndarray) -> np.ndarray:
        """What the symbols seen in the longer context count in this one."""
        if longer is None:
            return np.zeros(len(keys))
        sample, seen, context, own = longer
        return np.bincount(context, count[sample] * seen)[own]

    for order in range(ORDER, 1, -1):
        mask = np.uint64((1 << 64) - (1 << (8 * (8 - order))))
        nodes, sample, index = np.unique(keys & mask | symbol.astype(np.uint64), return_index=True, return_inverse=True)
        context = np.cumsum(np.diff(nodes & mask, prepend=nodes[:1] & mask) != 0)
        count = np.bincount(index, counts)
        own = context[index]
        distinct = np.bincount(context, count > 0)[own]
        settle(count[index], np.bincount(context, count)[own], distinct, excluded_by(count[index]))
        offered, longer = distinct, (sample, count > 0, context, own)
    after = pairs[last, symbol].astype(np.float64)
    distinct = (pairs > 0).sum(axis=1)[last]
    settle(after, pairs.sum(axis=1)[last], distinct, excluded_by(after))
    offered, alone = distinct, pairs.sum(axis=0)
    settle(alone[symbol], np.full(len(keys), alone.sum()), np.full(len(keys), (alone > 0).sum()), ((pairs > 0) @ alone)[last])
    result[open_] -= np.log10(256 - np.count_nonzero(alone))
    return result


def shortened(chances: np.ndarray) -> np.ndarray:
    """Single-precision numbers whose last six bits are zero, the nearest to ``chances``: right to four in a million."""
    bits = chances.astype(np.float32).view(np.uint32)
    return ((bits + np.uint32(32)) & ~np.uint32(63)).view(np.float32)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", kind_col: str | None = None) -> DataFrame:
    """Score every text with models trained on the rows that are not ``held_out``.

    Texts are read as words without regard to the case of A-Z, then one end; a null text is
    just an end. Returns id_col, held_out, n_tokens (words and end), n_known (tokens that
    training text has), train_tokens, ``base_score``: log10 of the text's probability by
    smoothed token frequencies, and ``score``: by the byte model. With ``kind_col``, a
    text's kind is predicted first and its words, in their order, then within that kind. A null
    ``held_out`` counts as false. Without training rows both models know nothing and
    still score.
    """
    kind = F.lit(SPACE) if kind_col is None else 0xC0 + F.crc32(F.coalesce(F.col(kind_col).cast("string"), F.lit(""))) % 64
    narrow = docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"), kind.cast("int").alias("mark"))
    pairs = byte_pairs(narrow.where(~F.col("held_out")))
    of_kind = np.log10((pairs[:, END] + 1) / (pairs[:, END].sum() + 256))

    def read(table: pa.Table):
        words, marks, train = split_words(table["text"], lower=True), table["mark"].to_numpy(), ~table["held_out"].to_numpy()
        hashes, index = np.unique(words.hashes, return_inverse=True)
        counts = np.r_[np.bincount(index, train[words.rows], minlength=len(hashes)), np.count_nonzero(train)]
        return words, marks, train, hashes, index, counts

    asked = {}  # the keys of the chunk at hand: each is asked about right before it is finished

    def ask(table: pa.Table) -> list[Question]:
        words, marks, train, hashes, _, counts = read(table)
        keys, times = count_contexts(words, marks, train)
        asked["keys"] = keys
        # Within a part, 48 bits of a word's hash tell it from all others.
        named = np.r_[hashes, _END_WORD]
        return [Question(named & ~np.uint64(0xFFFF), counts, named), Question(keys, times, scrambled(keys >> np.uint64(48)))]

    def count_words(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, index = np.unique(keys, return_inverse=True)
        counts = np.bincount(index, values)
        return counts[index], np.array([counts.sum(), np.count_nonzero(counts)])

    def predict(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, index = np.unique(keys, return_inverse=True)
        chances = log_chances(distinct, np.bincount(index, values, minlength=len(distinct)), pairs)
        return shortened(chances)[index], np.zeros(1)  # travels in less than half the room; sums are in double precision

    def finish(table: pa.Table, replies: list[np.ndarray], sums: list[np.ndarray]) -> pa.Table:
        words, marks, _, _, index, _ = read(table)
        counts, (tokens, distinct) = replies[0], sums[0]
        base = np.log10(counts + SMOOTHING) - np.log10(tokens + SMOOTHING * (distinct + 1))
        keys, score = asked.pop("keys"), of_kind[marks]
        for rows, found in byte_contexts(words, marks):
            distinct, place = np.unique(found, return_inverse=True)
            score += np.bincount(rows, replies[1][np.searchsorted(keys, distinct)][place], minlength=len(table))
        total = lambda x: np.bincount(words.rows, x, minlength=len(table))
        return pa.table({
            id_col: table[id_col], "held_out": table["held_out"], "n_tokens": np.bincount(words.rows, minlength=len(table)) + 1,
            "n_known": total(counts[index] > 0).astype(np.int64) + int(counts[-1] > 0), "train_tokens": np.full(len(table), int(tokens)),
            "base_score": total(base[index]) + base[-1], "score": score})

    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ask_corpus(in_chunks(narrow, id_col, "text", CHUNK_BYTES), ask, [count_words, predict], finish, schema, parts, dense=True)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by models trained on nine tenths of them, dealt by a checksum of their ids."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    return score_texts(read_table(spark, data_dir, "documents"), fold == 0, kind_col="lang")
