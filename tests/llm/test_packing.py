"""Packed sequences: the library's own ids, every piece once, no sequence beyond its size."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailforge.llm.packing import pack, packed_documents, sum_of_squares, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _assert_packed(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    return len(sequences)


def test_pieces_hold_the_librarys_ids(spark):
    texts = [None, "", " ", "it's we'RE 'll x's 12ab  \t q", "a \n b\n", "x <|endoftext|>, y", "日本語 テスト　 a", "a \n b", "Some words, " * 900, "end\x1c. é́—, ok"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(PATH)
    got = defaultdict(list)
    for r in token_pieces(docs, PATH, size=100).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)]
        assert sorted(got[i]) == [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def test_documents_fill_sequences(spark, sf001):
    rows = packed_documents(spark, sf001).collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    tokenizer = Tokenizer.from_file(PATH)
    held = defaultdict(int)
    for r in rows:
        held[r.doc_id] += r.length
    assert held == {t.doc_id: len(tokenizer.encode(t.text or "", add_special_tokens=False).ids) + 1 for t in texts}
    assert _assert_packed(rows, 2048) <= 1.03 * sum(held.values()) / 2048 + 1


def test_groups_grow_with_the_pieces_and_do_not_depend_on_partitions(spark):
    rng = random.Random(2)
    rows = [(i // 2, 0, 0, rng.randint(1, 64), i // 2) for i in range(3000)] + [(None, 0, 0, 64, 1)] * 40
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = pack(pieces.repartition(3), size=64, group_pieces=500).collect()
    assert len(got) == len(rows) and len({r.sequence_id >> 32 for r in got}) == 7
    assert _assert_packed(got, 64) < 1.15 * sum(r[3] for r in rows) / 64
    again = pack(pieces.repartition(7), size=64, group_pieces=500).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10, 33])
def test_rule_keeps_the_sum_of_squares_smallest(size):
    lengths = np.random.default_rng(1).integers(1, size + 1, 400)
    sequence, offset = sum_of_squares(lengths, size)
    free = {}
    for length, own, at in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        def total(space):
            after = [s for s in free.values() if 0 < s < size]
            if space < size:
                after.remove(space)
            after += [space - length] if space > length else []
            return sum(after.count(s) ** 2 for s in set(after))
        choices = {s for s in free.values() if s >= length} | {size}
        assert free.get(own, size) == size - at
        assert total(size - at) == min(map(total, choices)) or length == size
        free[own] = size - at - length
