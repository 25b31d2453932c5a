"""Ask the whole corpus about keys found in documents, without sending a row per key.

Many text jobs must know something about every n-gram that only the whole corpus
can tell: how many documents hold it, or which is the first. A Spark row per n-gram
would cost far more than the work itself, so documents are dealt into chunks of
bounded size and each chunk packs its distinct keys into one array per part of the
key space:

1. every chunk sends (keys, values) to each part: one entry per distinct key and
   chunk, however often the key occurs, so no key makes a part large;
2. every part combines the values of equal keys and replies to each chunk, one
   answer per key, in the order of asking;
3. every chunk works out its keys again and finishes with the answers at hand.

All three steps are plain grouped operations, so a lost task is simply run again.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "__chunk"
CHUNK_BYTES = 8 << 20


class Question(NamedTuple):
    """Distinct keys of a chunk with a number for each; ``home`` picks a key's part (default: the key itself).

    Keys of fewer bits travel lighter; those that then coincide within a part get one answer.
    """

    keys: np.ndarray
    values: np.ndarray
    home: np.ndarray | None = None


Ask = Callable[[pa.Table], list[Question]]
#: (keys, values) of all chunks to an answer per entry, and numbers about the part that every chunk gets the sum of.
Answer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deal documents by id into chunks of about ``chunk_bytes`` of text.

    Rows without an id are dealt by their text.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    key = F.coalesce(F.xxhash64(F.col(id_col)), F.lit(0))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(key)
    return docs.withColumn(CHUNK, F.pmod(key, F.lit(chunks)).cast("int"))


def _part_order(question: Question, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of their part, and where each part begins."""
    home = question.keys if question.home is None else question.home
    part = (home % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _packed(x: np.ndarray, dense: bool) -> bytes:
    """The array's bytes; if ``dense``, all first bytes, then all second ones and so on, compressed."""
    if not dense:
        return x.tobytes()
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(x: pa.Scalar, kind: str, dense: bool) -> np.ndarray:
    if not dense:
        return np.frombuffer(x.as_buffer(), kind)
    buffer, width = x.as_buffer(), np.dtype(kind).itemsize
    size = int.from_bytes(buffer[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(buffer[8:], size, codec="zstd"), np.uint8).reshape(width, size // width)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def return_freed_memory() -> None:
    """Hand memory that this process has freed back to the system, where the C library can.

    Large arrays leave gaps that the C library keeps. Python workers live on from task to task,
    so without this each holds the most that any earlier chunk needed.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def ask_corpus(docs: DataFrame, ask: Ask, answers: list[Answer], finish: Callable[..., pa.Table], schema: str,
               parts: int | None = None, dense: bool = False) -> DataFrame:
    """Run the three steps over documents from ``in_chunks``.

    ``finish(table, replies, sums)`` gets a chunk's documents, an answer array per
    question aligned with its keys, and the summed part numbers per question.
    ``parts``: pieces of the key space, each of which one task must hold; default
    twice the session's shuffle partitions. ``dense`` spends time on compression
    to write less, which pays for many sorted keys.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(table: pa.Table) -> pa.Table:
        out: dict[str, list] = {"part": [], "chunk": [], "kind": [], "type": [], "keys": [], "vals": []}
        chunk = table[CHUNK][0].as_py()
        return_freed_memory()
        for kind, question in enumerate(ask(table)):
            order, begins = _part_order(question, parts)
            keys, values = question.keys[order], question.values[order]
            for part in range(parts):
                span = slice(begins[part], begins[part + 1])
                for name, x in zip(out, (part, chunk, kind, keys.dtype.str, _packed(keys[span], dense), _packed(values[span].astype(np.int64), dense)), strict=True):
                    out[name].append(x)
        return pa.table(out, pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("kind", pa.int32()), ("type", pa.string()), ("keys", pa.binary()), ("vals", pa.binary())]))

    def reply(table: pa.Table) -> pa.Table:
        out = []
        return_freed_memory()
        for kind, answer in enumerate(answers):
            own = table.filter(pc.equal(table["kind"], kind))
            keys = [_unpacked(x, own["type"][0].as_py(), dense) for x in own["keys"]]
            values = [_unpacked(x, "<i8", dense) for x in own["vals"]]
            ends = np.cumsum([len(x) for x in keys])
            replies, sums = answer(np.concatenate(keys), np.concatenate(values))
            for chunk, x in zip(own["chunk"].to_pylist(), np.split(replies, ends[:-1]), strict=True):
                out.append({"chunk": chunk, "part": own["part"][0].as_py(), "kind": kind, "replies": _packed(x, dense),
                            "type": x.dtype.str, "sums": sums.astype(np.float64).tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("kind", pa.int32()), ("replies", pa.binary()), ("type", pa.string()), ("sums", pa.binary())]))

    def conclude(table: pa.Table, replied: pa.Table) -> pa.Table:
        replied = replied.sort_by([("kind", "ascending"), ("part", "ascending")])
        answered, totals = [], []
        return_freed_memory()
        for kind, question in enumerate(ask(table)):
            own = replied.filter(pc.equal(replied["kind"], kind))
            order, _ = _part_order(question, parts)
            found = np.concatenate([_unpacked(x, own["type"][0].as_py(), dense) for x in own["replies"]])
            back = np.empty_like(found)
            back[order] = found
            answered.append(back)
            totals.append(np.sum([np.frombuffer(x.as_buffer(), np.float64) for x in own["sums"]], axis=0))
        del question, order, found, back
        return_freed_memory()
        return finish(table, answered, totals)

    asked = docs.groupBy(CHUNK).applyInArrow(send, "part int, chunk int, kind int, type string, keys binary, vals binary")
    replied = asked.groupBy("part").applyInArrow(reply, "chunk int, part int, kind int, replies binary, type string, sums binary")
    return docs.groupBy(CHUNK).cogroup(replied.groupBy("chunk")).applyInArrow(conclude, schema)
