"""Exact token counts of every prefix of a text, for a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.parquet import read_table
from .words import byte_letters, slices

BUDGET = 1024
REMEMBERED = 200_000  # words whose counts a worker keeps at hand
LONGEST_SHARED = 32
#: How the tokenizer cuts texts before it merges bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece with the white space before it: where one ends, no later text moves the cut.
UNITS = regex.compile(r"\s*(?<! )'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")


class _Units(dict):
    """Counts of units met before, packed; worked out when first asked for."""

    def __init__(self, count: Callable[[str], list[int]]):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = np.array(self.count(text), np.int32).tobytes()
        if len(text) <= LONGEST_SHARED:
            self[text] = packed
        return packed


class PrefixCounter:
    """Counts tokens at every prefix by dynamic programming.

    The encoding of a prefix is that of a shorter prefix and one more token: the one that
    the tokenizer leaves as it is after the shorter prefix's last token. So each prefix
    needs only a look at the tokens that can end there, and words that begin alike share
    their work.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            specials = [t["content"] for t in json.load(f)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.letters = byte_letters()
        merge = tokenizer.model.tokenize
        self.stays = lru_cache(500_000)(lambda a, b: [t.value for t in merge(a + b)] == [a, b])
        self.known: dict[str, tuple[int, int]] = {}
        self.units = _Units(self.unit)
        self.blank = lru_cache(1000)(self.piece)

    def piece(self, text: str) -> list[int]:
        """Tokens of each prefix of one piece, by characters, from the first."""
        spelled = "".join([self.letters[b] for b in text.encode()])
        begins, counts = [0], [0]  # of the last token of each prefix; tokens so far
        for end in range(1, len(spelled) + 1):
            shared = spelled[:end] if end <= LONGEST_SHARED else None
            if (found := self.known.get(shared)) is None:
                # Most often the last token grows by one byte, or a new one begins.
                for begin in (begins[-1], end - 1, *range(max(0, end - self.longest), end - 1)):
                    token = spelled[begin:end]
                    if token in self.vocabulary and (begin == 0 or self.stays(spelled[begins[begin]:begin], token)):
                        break
                found = begin, counts[begin] + 1
                if shared is not None:
                    if len(self.known) >= 4 * REMEMBERED:
                        self.known.clear()
                    self.known[shared] = found
            begins.append(found[0])
            counts.append(found[1])
        if len(text) == len(spelled):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in text)]

    def unit(self, text: str) -> list[int]:
        """Tokens of each prefix of a unit. White space is one piece while nothing follows it."""
        *before, piece = PIECES.findall(text)
        blank = len(text) - len(text.lstrip())
        done = sum(self.piece(p)[-1] for p in before)
        counts = [*self.blank(text[:blank])] if blank else []
        if piece[0] == "'" and len(piece) > 2 and piece[1].isalpha():  # only a complete 're, 've or 'll is one piece
            return [*counts, done + 1, done + 2, done + self.piece(piece)[-1]]
        if blank < len(text):
            counts += [done + n for n in self.piece(piece)[blank - len(text) + len(piece):]]
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of text[:1], text[:2], ..., text. A special token's string is one token once complete."""
        found, base, at = [], 0, 0
        for match in self.special.finditer(text):
            head = self._plain(text[at:match.end()])  # as ordinary text until its last character
            whole = self._plain(text[at:match.start()])
            head[-1] = (whole[-1] if len(whole) else 0) + 1
            found.append(head + base)
            base, at = base + int(head[-1]), match.end()
        found.append(self._plain(text[at:]) + base)
        return np.concatenate(found)

    def _plain(self, text: str) -> np.ndarray:
        packed = [self.units[u] for u in UNITS.findall(text)]
        counts = np.frombuffer(b"".join(packed), np.int32)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        totals = counts[np.cumsum(lengths) - 1]
        return counts + np.repeat(np.cumsum(totals) - totals, lengths)


@lru_cache(2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, budgets: list[int] | None = None, prefixes: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens, fits[, prefix_tokens]) per row: exact counts of a byte-level BPE tokenizer.

    ``fits`` holds, for each of ``budgets``, the characters of the longest prefix that encodes
    to no more tokens. ``prefix_tokens``, if asked for, holds the count of every prefix, the
    empty one first; ``tokens_at`` and ``longest_within`` answer from it later without the
    tokenizer. Begin and end tokens are not added; a special token's string inside a text
    is that token. Null and empty texts have no tokens. ``tokenizer``: path of a
    ``tokenizers`` file, which every worker must have.
    """
    budgets = budgets or []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = counter(tokenizer).prefixes
        for batch in slices(batches, "text"):
            rows = [np.r_[np.int64(0), prefix(text)] if text else np.zeros(1, np.int64) for text in batch["text"].to_pylist()]
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            columns = [batch["id"], size, pa.array([int(r[-1]) for r in rows], pa.int64()),
                       pa.array([[int(np.flatnonzero(r <= b)[-1]) for b in budgets] for r in rows], pa.list_(pa.int64()))]
            names = ["id", "n_bytes", "n_tokens", "fits"]
            if prefixes:
                columns.append(pa.array([r.astype(np.int32) for r in rows], pa.list_(pa.int32())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, n_bytes long, n_tokens long, fits array<long>" + ", prefix_tokens array<int>" * prefixes
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema).withColumnRenamed("id", id_col)


def tokens_at(prefix_tokens: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` of a text, from its ``prefix_tokens``; null beyond its end."""
    return F.try_element_at(prefix_tokens, (characters + 1).cast("int"))


def longest_within(prefix_tokens: Column, budget: Column) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens, from its ``prefix_tokens``."""
    return F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, whether it exceeds 1,024 tokens, and how many characters fit into them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts(read_table(spark, data_dir, "documents"), tokenizer, [BUDGET])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > BUDGET).alias("over_limit"), F.col("fits")[0].alias("fit_chars"))
