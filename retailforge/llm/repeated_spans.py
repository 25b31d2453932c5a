"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.parquet import read_table
from .exchange import Question, ask_corpus, in_chunks
from .words import SPACES, split_words, windows

WINDOW = 13
_LAST = np.iinfo(np.int64).max


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``window`` words which also starts in a document with a smaller id.

    Every window of every text is hashed (Rabin-Karp) and the first document of each
    hash found across the corpus; overlapping windows merge into maximal intervals.
    Windows are judged on the input texts, so the first document keeps its copy.

    Returns the input columns, the text without the removed intervals (white space
    stays), and ``n_words``, ``n_removed`` and ``spans``: the intervals as first word
    and word after the last. Columns of these names are replaced. A null text stays
    null and has no words. A null id counts as larger than all others; rows with equal
    ids take nothing from one another.
    """
    added = ["n_words", "n_removed", "spans"]
    kept = docs.drop(*added)
    fields = {f.name: f for f in kept.schema.fields}
    schema = T.StructType([*fields.values(), *T._parse_datatype_string(
        "n_words long, n_removed long, spans array<struct<first:long,after:long>>").fields])

    def found(table: pa.Table):
        words = split_words(table[text_col])
        ids = table[id_col].cast(pa.int64()).fill_null(_LAST).to_numpy()
        hashes, at = windows(words, window)
        keys, index = np.unique(hashes, return_inverse=True)
        owner = ids[words.rows[at]]
        first = np.full(len(keys), _LAST)
        np.minimum.at(first, index, owner)
        return words, at, index, owner, keys, first

    def ask(table: pa.Table) -> list[Question]:
        *_, keys, first = found(table)
        order = np.argsort(first, kind="stable")  # equal neighbours pack well
        return [Question(keys[order], first[order])]

    def answer(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, index = np.unique(keys, return_inverse=True)
        first = np.full(len(distinct), _LAST)
        np.minimum.at(first, index, values)
        return first[index] < values, np.zeros(1)

    def finish(table: pa.Table, replies: list[np.ndarray], _) -> pa.Table:
        words, at, index, owner, keys, first = found(table)
        earlier = np.empty(len(keys), bool)
        earlier[np.argsort(first, kind="stable")] = replies[0]
        repeated = at[earlier[index] | (owner > first[index])]
        edge = np.zeros(len(words.rows) + 1, np.int32)
        edge[repeated] += 1
        edge[repeated + window] -= 1
        removed = np.cumsum(edge[:-1]) > 0
        counted = np.bincount(words.rows, minlength=len(table))
        begins = np.r_[0, np.cumsum(counted)]
        # An interval begins where a removed word follows a kept one or another row's word.
        new_row = np.diff(words.rows, prepend=-1) != 0
        opens = np.flatnonzero(removed & (new_row | ~np.r_[False, removed[:-1]]))
        closes = np.flatnonzero(removed & np.r_[new_row[1:] | ~removed[1:], True][:len(removed)]) + 1
        texts, spans = table[text_col].to_pylist(), [[] for _ in range(len(table))]
        cut = np.flatnonzero(np.bincount(words.rows[opens], minlength=len(table)))
        lo = np.searchsorted(opens, begins)
        for row in cut:
            base, raw, pieces = words.offsets[row], words.data[words.offsets[row]:words.offsets[row + 1]].tobytes(), []
            done = 0
            for a, b in zip(opens[lo[row]:lo[row + 1]], closes[lo[row]:lo[row + 1]], strict=True):
                pieces.append(raw[done:words.starts[a] - base])
                done = words.ends[b - 1] - base
                spans[row].append({"first": int(a - begins[row]), "after": int(b - begins[row])})
            texts[row] = b"".join([*pieces, raw[done:]]).decode()
        out = {name: table[name] for name in fields} | {
            text_col: pa.array(texts, table.schema.field(text_col).type), "n_words": counted,
            "n_removed": np.bincount(words.rows[removed], minlength=len(table)),
            "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
        }
        return pa.table(out)

    return ask_corpus(in_chunks(kept, id_col, text_col), ask, [answer], finish, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat 13-word passages of earlier documents, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
