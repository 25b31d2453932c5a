"""Training sequences of a fixed size, filled with whole documents.

Documents are turned into token ids; only those longer than a sequence are cut. The pieces
are dealt evenly over groups of bounded size, and each group is packed by the sum-of-squares
rule: a piece goes where the squared numbers of open sequences per free space become smallest,
so that no free space becomes common and a fitting piece stays likely to come.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_index_counted
from ..session import checkpointed
from ..sources.parquet import read_table
from .token_counts import PIECES
from .word_ids import WordEncoder, ragged
from .words import byte_letters, hash_ranges, slices, split_words

SEQUENCE = 2048
END_ID = 0
GROUP_PIECES = 1 << 15
#: The shortest pieces, about so many sequences' worth, wait until the end and fill what is left open.
FILLERS = 80
#: White space that only Unicode knows; before other white space the tokenizer takes both together.
_WIDE_SPACE = "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_PLAIN = frozenset(map(chr, [*range(9, 14), *range(32, 127), *range(0xA1, 0x250)]))
_LETTER = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


class SpacedEncoder(WordEncoder):
    """Encodes texts with a byte-level BPE file whose tokens may begin with white space.

    Each word with the white space before it, and what follows its first mark, are encoded
    once. No token reaches from a letter into a mark or white space after it, unless a text
    holds a special token or Unicode white space before other white space: such texts are
    encoded as one.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.letters = dict(enumerate(byte_letters()))
        self.space = self.letters[0x20]
        self.merge = self.tokenizer.model.tokenize
        self.piece = lru_cache(100_000)(self.merged)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        escaped = ["".join(f"\\x{{{ord(c):x}}}" for c in t) for t in special]
        self.whole = "|".join([f"[{_WIDE_SPACE}][ \t-\r]", *escaped])

    def merged(self, piece: str) -> bytes:
        return self.packed(piece.encode().decode("latin-1").translate(self.letters))

    def packed(self, spelled: str) -> bytes:
        return array("I", [t.id for t in self.merge(spelled)]).tobytes()

    def ids(self, text: str) -> bytes:
        if text[0] == " " and text.isascii() and text[1:].isalpha():  # most words, one piece each
            return self.packed(self.space + text[1:])
        if not _PLAIN.issuperset(text) or "<|" in text:
            return self.slowly(text)
        return b"".join([self.piece(p) for p in PIECES.findall(text)])

    def distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(column)
        data, offsets = words.data, words.offsets
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[words.ends] = True
        cut[offsets] = True
        whole = pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(whole):
            cut[offsets[row] + 1:offsets[row + 1]] = False
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        hashes, first, index = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        names = hashes.tolist()
        known = self.remember(names)
        packed, raw = list(map(known.get, names)), data.tobytes()
        new = [i for i, ids in enumerate(packed) if ids is None]
        for i, a, b in zip(new, starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True):
            known[names[i]] = packed[i] = self.ids(raw[a:b].decode())
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return rows, index, np.frombuffer(b"".join(packed), np.uint32), np.fromiter(map(len, packed), np.int64, len(packed)) // 4

    def remember(self, names: list[int], most: int = 1_000_000) -> dict[int, bytes]:
        """What is known, without the words that no longer occur once it grows too large."""
        if len(self.known) > most:
            self.known = {name: self.known[name] for name in names if name in self.known}
        return self.known


@lru_cache(2)
def encoder(path: str) -> SpacedEncoder:
    return SpacedEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, piece, start, length, ids_crc32): each text's ids and ``end_id``, cut to at most ``size`` ids.

    Only longer texts are cut; then all pieces but the first are full. ``start``: the row's
    ids before the piece. ``ids_crc32``: of the piece's ids as little-endian unsigned 32-bit
    integers. Null and empty texts hold the end alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in slices(batches, "text", 2 << 20):
            ids, held = words.encode(batch["text"], end_id)
            count = -(-held // size)
            row, piece = np.repeat(np.arange(len(batch)), count), ragged(np.zeros(len(batch), np.int64), count)
            first = held - (count - 1) * size
            start = np.where(piece > 0, first[row] + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, first[row])
            data = memoryview(ids.astype("<u4")).cast("B")
            ends = np.cumsum(length)
            crcs = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crcs, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)[id_col]
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, placed in the given order."""
    open_with: list[list[int]] = [[] for _ in range(size)]  # sequences by free space
    count = np.zeros(size + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, length in enumerate(lengths.tolist()):
        space = size
        if length < size:
            # Taking an open sequence of space g changes the sum by 2 * (count[g - length] - count[g]) + 2; filling it up only takes one away.
            before, after = count[length:], count[:size + 1 - length]
            change = 2 * (after - before) + 2
            change[0] = 1 - 2 * before[0]
            change[before == 0] = np.iinfo(np.int64).max
            change[-1] = 2 * count[size - length] + 1  # a new sequence
            space = length + int(np.argmin(change))
        if space == size:
            sequence[i], used = used, used + 1
        else:
            sequence[i] = open_with[space].pop()
            count[space] -= 1
        offset[i] = size - space
        if space > length:
            open_with[space - length].append(int(sequence[i]))
            count[space - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece, ``length`` ids long, stands.

    Pieces are ranked by length and dealt in turn, so every group gets the same mix and the
    number of groups grows with the pieces. A group leaves about a sequence open at its end.
    The same pieces are packed alike, however they are spread. Lengths lie between 1 and ``size``.
    """
    columns = pieces.columns
    ranked, total = dense_index_counted(pieces, ["length", *[c for c in columns if c != "length"]], "rank")
    groups = max(1, -(-total // group_pieces))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        lengths = table["length"].to_numpy()
        fillers = int(np.searchsorted(np.cumsum(lengths), FILLERS * size, side="right"))
        group = table["group"][0].as_py()
        order = np.r_[fillers + np.random.default_rng(group).permutation(len(lengths) - fillers), np.arange(fillers)[::-1]]
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        sequence[order], offset[order] = sum_of_squares(lengths[order], size)
        return table.select(columns).append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.withColumn("group", F.col("rank") % groups).groupBy("group").applyInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents' tokens in sequences of at most 2,048."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(checkpointed(token_pieces(read_table(spark, data_dir, "documents"), tokenizer)))
