"""Sample segmentations of texts into SentencePiece pieces, and decode them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ..sources.parquet import read_table
from .word_ids import ragged
from .words import BYTE_CODES, hash_ranges, powers, scrambled, slices, split_words, utf8

SHARPNESS = 1.0
RARE = -14.0  # log-weight of a byte piece
_TOP = np.uint64(44)
SPACE_LETTER = "▁"  # stands for a space in pieces


class Lattice:
    """The pieces of a model and the ways in which they cover a string of bytes.

    Nodes are the places between bytes; an edge is a piece. A segmentation's chance is in
    proportion to the product of its pieces' weights. Weights are exp(score) for a model
    with log-probabilities; a BPE model's scores only rank its pieces, which are then
    taken to be as frequent as Zipf's law has it, 1 / rank. ``sharpness`` is a power of
    the weights: more makes samples alike, 0 makes all segmentations equally likely.
    """

    def __init__(self, path: str, sharpness: float):
        model = SentencePieceProcessor(model_file=path)
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        ranked = scores.min() < -1000
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.text, self.pieces = [b""] * len(scores), {}
        for i, score in enumerate(scores.tolist()):
            if model.is_byte(i):
                self.text[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[i] = model.id_to_piece(i).replace(SPACE_LETTER, " ").encode()
                # Runs of spaces carry no rank; they weigh as the rarest piece.
                self.pieces[self.text[i]] = i, sharpness * (-np.log(1 - max(score, -len(scores))) if ranked else score)
        spelled = np.frombuffer(b"".join(self.pieces), np.uint8)
        ends = np.cumsum([len(t) for t in self.pieces])
        keys = hash_ranges(spelled, np.r_[0, ends[:-1]], ends, mixed=False)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.likely = np.zeros(1 << 20, bool)  # by a key's top bits: rules out most strings at once
        self.likely[self.keys >> _TOP] = True
        ids, weights = zip(*self.pieces.values(), strict=True)
        self.ids, self.weights = np.array(ids, np.int32)[order], np.array(weights, np.float32)[order]
        self.spans = sorted({len(t) for t in self.pieces})
        self.lengths = np.array([len(t) for t in self.text])
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def filter(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward filtering of units that lie end to end in ``data``.

        Returns the edges by end node: (end, bytes spanned, piece, chance that at most this
        edge ends there). Each unit has one node more than bytes.
        """
        unit = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        depth = (np.arange(1, len(data) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)  # of the node behind each byte
        up, total = powers(len(data)), np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[0], dtype=np.uint64, out=total[1:])
        lead = data & 0xC0 != 0x80
        width = np.diff(np.r_[np.flatnonzero(lead), len(data)])
        width = np.repeat(width, width)  # of the character that each byte belongs to
        bare = np.ones(len(data), bool)  # bytes of characters that no piece spells serve as pieces
        found = []
        for length in self.spans:
            last = np.flatnonzero(depth >= length)
            keys = (total[last + 1] - total[last + 1 - length]) * up[1][last + 1 - length]
            likely = self.likely[keys >> _TOP]
            last, keys = last[likely], keys[likely]
            at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            equal = self.keys[at] == keys
            last, at = last[equal], at[equal]
            if length <= 4:
                whole = last[(width[last] == length) & lead[last + 1 - length]]
                for back in range(length):
                    bare[whole - back] = False
            found.append((last.astype(np.int32), np.full(len(last), length, np.int32), self.ids[at], self.weights[at]))
        single = np.flatnonzero(bare)
        found.append((single.astype(np.int32), np.ones(len(single), np.int32), self.bytes[data[single]], np.full(len(single), RARE, np.float32)))
        last, length, piece, weight = map(np.concatenate, zip(*found, strict=True))

        order = np.lexsort((last, depth[last]))
        last, length, piece, weight = last[order], length[order], piece[order], weight[order]
        node = last + 1 + unit[last]
        reached = np.zeros(len(data) + len(sizes))  # log of the weight of all ways to each node
        chance = np.empty(len(last))
        steps = np.flatnonzero(np.diff(depth[last], prepend=0))
        for a, b in zip(steps, np.r_[steps[1:], len(last)], strict=True):
            ways = reached[node[a:b] - length[a:b]] + weight[a:b]
            firsts = np.flatnonzero(np.diff(node[a:b], prepend=-1))
            each = np.diff(np.r_[firsts, b - a])
            most = np.maximum.reduceat(ways, firsts)
            ways = np.exp(ways - np.repeat(most, each))
            sums = np.add.reduceat(ways, firsts)
            running = np.cumsum(ways / np.repeat(sums, each))
            chance[a:b] = running - np.repeat(np.arange(len(firsts)), each)
            reached[node[a:b][firsts]] = most + np.log(sums)
        order = np.argsort(node, kind="stable")
        return node[order], length[order], piece[order], chance[order]

    def sample(self, column: pa.Array, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each row, as all ids end to end and how many each row has.

        Backward sampling: from the end of each word, an edge is drawn by its chance until the
        word's begin is reached, all words side by side. Draws depend on ``seed``, the row's
        key and the place in the text alone.
        """
        words = split_words(column)
        data, offsets = words.data, words.offsets
        # A space joins the word after it; other white space makes units of its own.
        cut = np.zeros(len(data) + 1, bool)
        spaced = (data[words.starts - 1] == 32) & ~np.isin(words.starts, offsets)
        cut[words.starts - spaced] = cut[words.ends] = cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        front = np.isin(starts, offsets)  # the model puts a space before each text
        rows = np.searchsorted(offsets, starts, side="right") - 1
        names = hash_ranges(data, starts, ends) ^ front.astype(np.uint64)

        _, first, index = np.unique(names, return_index=True, return_inverse=True)
        size = (ends - starts + front)[first]
        units = np.full(int(size.sum()), 32, np.uint8)
        units[ragged((np.cumsum(size) - size + front[first]), size - front[first])] = data[ragged(starts[first], size - front[first])]
        node, span, piece, chance = self.filter(units, size)
        place = node + chance
        base = np.cumsum(size + 1) - size - 1

        # Words are followed in the order of their lattices, which keeps look-ups close together.
        turn = np.argsort(index, kind="stable")
        at, own = size[index[turn]], base[index[turn]]
        state = scrambled(scrambled(keys[rows[turn]] + np.uint64(seed)) + (starts[turn] - offsets[rows[turn]]).astype(np.uint64))
        counts, drawn, step = np.zeros(len(starts), np.int64), [], 0
        while len(turn):
            draw = (scrambled(state + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            edge = np.searchsorted(place, own + at + draw * (1 - 1e-6), side="right")
            drawn.append((turn, piece[edge]))
            counts[turn] += 1
            at = at - span[edge]
            left = at > 0
            turn, at, own, state, step = turn[left], at[left], own[left], state[left], step + 1
        last = np.cumsum(counts) - 1
        out = np.empty(int(counts.sum()), np.int32)
        for step, (unit, ids) in enumerate(drawn):
            out[last[unit] - step] = ids
        return out, np.bincount(rows, counts, minlength=len(column)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes end to end and their lengths; the space before each text is taken off."""
        lengths = self.lengths[ids]
        data = self.flat[ragged(self.starts[ids], lengths)]
        begins = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        keep = np.ones(len(data), bool)
        keep[begins[:-1][counts > 0]] = False
        return data[keep], np.diff(begins) - (counts > 0)


@lru_cache(2)
def lattice(path: str, sharpness: float) -> Lattice:
    return Lattice(path, sharpness)


def sample_pieces(docs: DataFrame, model: str, seed: int = 1, sharpness: float = SHARPNESS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_pieces, pieces, lossless): one sampled segmentation per row, as piece ids.

    The same seed, id and text give the same pieces, however the rows are spread; rows that
    repeat an id and a text repeat its pieces. ``lossless`` says that decoding gave the text
    back. Null and empty texts have no pieces. ``model``: path of a SentencePiece file without
    normalisation, which every worker must have.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model, sharpness)
        for batch in slices(batches, "text", 1 << 20):
            ids, counts = pieces.sample(batch["text"], batch["key"].to_numpy().view(np.uint64), seed)
            decoded, lengths = pieces.decode(ids, counts)
            data, offsets = utf8(batch["text"])
            ends = np.r_[0, np.cumsum(lengths)]
            same = [np.array_equal(data[a:b], decoded[c:d]) for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids)), pa.array(same, pa.bool_())],
                names=["id", "n_pieces", "pieces", "lossless"])

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("key"))
    return rows.mapInArrow(encode, f"id {kind}, n_pieces long, pieces array<int>, lossless boolean").withColumnRenamed("id", id_col)


def decode_pieces(df: DataFrame, model: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Add the text that each row's pieces spell, in place of a column of that name. Null and empty lists spell an empty text."""
    df = df.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model, SHARPNESS)
        for batch in batches:
            lists = batch[pieces_col]
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
            data, lengths = pieces.decode(lists.flatten().to_numpy(), counts)
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, text.cast(pa.string())], names=[*batch.schema.names, text_col])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(text_col, T.StringType())]))


def model_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document."""
    return sample_pieces(read_table(spark, data_dir, "documents"), model or model_path())
