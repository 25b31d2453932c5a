"""Token ids in compressed blocks that can be decoded apart (range asymmetric numeral system).

A file set is a folder with two Parquet tables. ``blocks`` has one row per block: the ids and
lengths of its documents and their tokens as one entropy-coded stream. ``model`` holds the token
frequencies that all blocks share, so the folder alone is enough to decode it. A block's tokens are
dealt to interleaved lanes, coded side by side. Checkpoints hold the lanes' states at regular
steps, so that decoding may begin in mid-block, and a CRC-32 guards the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_work_path
from ..sources.parquet import read_table
from .word_ids import encoder
from .words import slices

END_ID = 1
BLOCK_TOKENS = 1 << 20
LANES = 4096
CHECKPOINT_STEPS = 128
SCALE = 20  # bits: all frequencies sum up to 2**20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Frequencies(NamedTuple):
    """Each token's share of 2**SCALE, where its range begins, and the token of every place."""

    share: np.ndarray
    begin: np.ndarray
    token: np.ndarray


def frequencies(counts: np.ndarray) -> Frequencies:
    """Shares in proportion to ``counts``, at least 1 for each token that occurs."""
    total = 1 << SCALE
    share = np.where(counts > 0, np.maximum(1, counts * (total / max(1, counts.sum()))).astype(np.int64), 0)
    # What rounding leaves over or takes too much is settled with the largest shares.
    for token in np.argsort(-share, kind="stable"):
        change = max(total - int(share.sum()), 1 - int(share[token])) if share.sum() > total else total - int(share.sum())
        if not change:
            break
        share[token] += change
    return ranges(share)


def ranges(share: np.ndarray) -> Frequencies:
    """Lay the tokens' shares side by side."""
    return Frequencies(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64), np.repeat(np.arange(len(share), dtype=np.uint32), share))


class Block(NamedTuple):
    """``states`` and ``places`` of the stream at each checkpoint, the first at the block's begin."""

    tokens: int
    lanes: int
    stream: bytes
    states: bytes
    places: list[int]
    crc32: int


def encode_block(ids: np.ndarray, model: Frequencies) -> Block:
    lanes = int(np.clip(len(ids) // 256, 1, LANES))
    steps = -(-len(ids) // lanes)
    state, out, written, points = np.full(lanes, _LOW), [], 0, []
    shift, limit = np.uint64(SCALE), np.uint64(31 + 32 - SCALE)
    for step in range(steps - 1, -1, -1):
        own = ids[step * lanes:(step + 1) * lanes]
        x, share = state[:len(own)], model.share[own]
        full = (x >> limit) >= share
        words = x[full].astype(np.uint32)
        out.append(words)
        written += len(words)
        x[full] >>= _WORD
        whole, rest = np.divmod(x, share)
        state[:len(own)] = (whole << shift) + rest + model.begin[own]
        if step % CHECKPOINT_STEPS == 0:
            points.append((written, state.copy()))
    places = [written - at for at, _ in reversed(points)]
    return Block(len(ids), lanes, np.concatenate(out[::-1] or [np.zeros(0, np.uint32)]).tobytes(),
                 b"".join(x.tobytes() for _, x in reversed(points)), places, zlib.crc32(ids.astype("<u4").tobytes()))


def decode_block(block: Block, model: Frequencies, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from a checkpoint on; from the first, they are checked."""
    steps, lanes = -(-block.tokens // block.lanes), block.lanes
    if not steps:
        return np.zeros(0, np.uint32)
    words = np.frombuffer(block.stream, np.uint32).astype(np.uint64)
    state = np.frombuffer(block.states, np.uint64).reshape(-1, lanes)[checkpoint].copy()
    at, begin = block.places[checkpoint], checkpoint * CHECKPOINT_STEPS
    out = np.empty(block.tokens - begin * lanes, np.uint32)
    low, shift = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for step in range(steps - begin):
        own = out[step * lanes:(step + 1) * lanes]
        x = state[:len(own)]
        place = x & low
        own[:] = model.token[place]
        x[:] = model.share[own] * (x >> shift) + place - model.begin[own]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = x[empty] << _WORD | words[at:at + len(empty)]
        at += len(empty)
    if checkpoint == 0 and zlib.crc32(out.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a block's tokens do not match their checksum")
    return out


def token_frequencies(staged: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` ids occurs in the staged blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_buffer(), _id_type(size)), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["token", "n"])

    counts = np.zeros(size, np.int64)
    for token, n in staged.select("ids").mapInArrow(count, "token int, n long").where("n > 0").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def _id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


_STAGED = "part int, block int, doc_ids array<long>, lengths array<int>, ids binary"
_BLOCKS = ("part int, block int, doc_ids array<long>, lengths array<int>, tokens int, lanes int, stream binary, "
           "states binary, places array<int>, crc32 long")
_MODEL = "token int, share long"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` to each and write all ids in ascending order of document id.

    Null and empty texts hold the end alone; rows without an id come first; equal ids follow
    one another. A text longer than a block makes a block of its own. ``path`` must not exist
    yet. Texts are tokenised once: the ids wait in the shared folder until all of them are counted.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = narrow.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text")).withColumn("part", F.spark_partition_id())
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block, part = encoder(tokenizer), 0, 0
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            ids, lengths, names = zip(*held, strict=True)
            columns = [[part], [block], [np.concatenate(names)], [np.concatenate(lengths)], [np.concatenate(ids).astype(_id_type(size)).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, staged_schema, strict=True)], schema=staged_schema)

        for batch in slices(batches, "text", 2 << 20):
            part = batch["part"][0].as_py()
            held.append((*words.encode(batch["text"], end_id), np.array(batch["id"].to_pylist(), object)))
            if sum(len(x[0]) for x in held) >= BLOCK_TOKENS:
                yield packed()
                held.clear()
                block += 1
        if held:
            yield packed()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ranges(share)
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1)
                ids = np.frombuffer(own["ids"][0].as_buffer(), _id_type(size)).astype(np.uint32)
                block = [pa.array([x], f.type) for x, f in zip(encode_block(ids, model), block_fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*own.columns[:4], *block], names=[*own.schema.names[:4], *Block._fields])

    staged_schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())])
    block_fields = pa.schema([("tokens", pa.int32()), ("lanes", pa.int32()), ("stream", pa.binary()), ("states", pa.binary()),
                              ("places", pa.list_(pa.int32())), ("crc32", pa.int64())])
    waiting = new_work_path(spark, "token_ids")
    sorted_docs.mapInArrow(tokenize, _STAGED).write.option("compression", "zstd").parquet(waiting)
    staged = spark.read.schema(_STAGED).parquet(waiting)
    share = frequencies(token_frequencies(staged, size)).share.astype(np.int64)
    model = [(int(token), int(share[token])) for token in np.flatnonzero(share)]
    spark.createDataFrame(model, _MODEL).coalesce(1).write.parquet(f"{path}/model")
    staged.mapInArrow(compress, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_model(spark: SparkSession, path: str) -> np.ndarray:
    """Each token's share, from the files; one number per entry of the vocabulary."""
    rows = spark.read.schema(_MODEL).parquet(f"{path}/model").collect()
    share = np.zeros(1 + max(r["token"] for r in rows), np.int64)
    share[[r["token"] for r in rows]] = [r["share"] for r in rows]
    return share


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the files.

    ``start``: tokens of all documents before it. ``ids_crc32``: of its ids as little-endian
    unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ranges(share)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(*(row[name] for name in Block._fields))
                tokens = decode_block(block, model).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(tokens).cast("B")
                crcs = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                n = len(lengths)
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["block"], np.int32)),
                           pa.array(ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())]
                names = ["doc_id", "part", "block", "inner", "n_tokens", "ids_crc32"]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(tokens.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    share = read_model(spark, path)
    files = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    blocks = files.select("part", "block", F.col("tokens").cast("long").alias("tokens"))
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", earlier(Window.orderBy("part")).alias("before_part"))
    places = blocks.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("before_block")).join(parts, "part")
    found = files.mapInArrow(decode, "doc_id long, part int, block int, inner long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)
    return found.join(places, ["part", "block"]).select(
        "doc_id", (F.col("before_part") + F.col("before_block") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * ids)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' tokens to files under the shared folder and report what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path, ids=False)
