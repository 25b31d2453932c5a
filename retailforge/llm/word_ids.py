"""Token ids of whole text columns, each distinct word encoded once."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from .words import byte_letters, split_words

REMEMBERED = 1_200_000  # words a worker keeps at hand, about 150 bytes each
#: What NFC or more than lower case may change, white space other than that between words, and how special tokens begin.
ODD = regex.compile(r"[^\n!-~\u00a1-\u024f]|<\|")
_END = b"."  # of a word; ids take four bytes each


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of the given runs, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pattern(path: str) -> regex.Pattern | None:
    """How a byte-level tokenizer cuts lower-case text before it merges, or the end of a line; None if it works otherwise."""
    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    changes = [x["type"] for x in (config["normalizer"] or {}).get("normalizers", [])]
    cuts = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if changes != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in cuts] != ["Split", "ByteLevel"]:
        return None
    return regex.compile(cuts[0]["pattern"]["Regex"] + r"|\n")


class _Pieces(dict):
    """Ids of the pieces met before, packed; worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, piece: str) -> bytes:
        if piece == "\n":
            self[piece] = _END
            return _END
        if len(self) >= REMEMBERED:
            self.clear()
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        packed = self[piece] = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        return packed


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never reach across white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.known: dict[int, bytes] = {}
        self.pattern, self.pieces = _pattern(path), _Pieces(self.tokenizer)

    def slowly(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def spell(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The ids of each of the given words, packed.

        Most words are cut and merged all at once; the tokenizer's other steps would not change them.
        """
        lines = np.full(int(sizes.sum()) + len(sizes), ord("\n"), np.uint8)
        lines[ragged(np.cumsum(sizes + 1) - sizes - 1, sizes)] = data[ragged(starts, sizes)]
        text = lines.tobytes().decode()
        words = text.split("\n")[:-1]
        if self.pattern is None:
            return [self.slowly(w) for w in words]
        pieces = self.pieces
        found = [pieces[p] for p in self.pattern.findall(text.lower())]
        length = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(length)[length == len(_END)].tolist()
        packed = b"".join(found)
        out = [packed[a:b - 1] for a, b in zip([0, *ends], ends, strict=False)]
        odd = [m.start() for m in ODD.finditer(text)]
        if odd:
            last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            for i in np.unique(np.searchsorted(last, odd, side="right")).tolist():
                out[i] = self.slowly(words[i])
        return out

    def distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row of each word, its number among the distinct words, their ids end to end, and how many each has)."""
        words = split_words(column)
        hashes, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
        names, known = hashes.tolist(), self.known
        if len(known) > REMEMBERED:  # words that still occur stay
            known = self.known = {h: known[h] for h in names if h in known}
        new = [i for i, h in enumerate(names) if h not in known]
        if new:
            at = first[new]
            known.update(zip([names[i] for i in new], self.spell(words.data, words.starts[at], words.ends[at] - words.starts[at]), strict=True))
        packed = [known[h] for h in names]
        return words.rows, index, np.frombuffer(b"".join(packed), np.uint32), np.fromiter(map(len, packed), np.int64, len(packed)) // 4

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column with ``end`` after each row, and how many each row has."""
        rows, index, ids, lengths = self.distinct(column)
        taken = lengths[index]
        held = np.bincount(rows, taken, minlength=len(column)).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        out = np.full(int(held.sum()) + len(column), end, np.uint32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(held + 1) - 1] = False
        out[inner] = ids[ragged(starts[index], taken)]
        return out, held + 1


@lru_cache(2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
