"""Periodic runs against a plain search at every period."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retailforge.llm.periodic_runs import Grammar, collapse_runs, run_report, strongest_run


def _plain(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts(n=600):
    rng = random.Random(3)
    texts = []
    for _ in range(n):
        letters, words = "abcdef"[:rng.randint(1, 6)], []
        while rng.random() < 0.8:
            words += ([rng.choice(letters) for _ in range(rng.randint(1, 6))] * 9)[:rng.randint(1, 40)]
        texts.append(words)
    return texts


def test_runs_and_what_is_left_equal_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, rng_space(i).join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs = _plain(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_dropped) == (len(words), len(gone))


def rng_space(i):
    return [" ", "\n", " \t "][i % 3]


def test_grammar_measures_common_extensions():
    rng = np.random.default_rng(0)
    for size in (2, 3, 50, 400):
        text = np.r_[rng.integers(0, 2, size), 9].astype(np.uint64)
        a, b = np.nonzero(~np.eye(len(text), dtype=bool))
        want = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
        assert Grammar(text).extension(a, b).tolist() == want


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", None), (1, "", None), (2, " \n", "y"), (3, "no no no no no no", "z"), (4, "a b " * 30000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, r.text, r.n_words, len(r.runs)) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 0, 0), (1, "", 0, 0), (1, "", 0, 0), (2, "", 0, 0), (3, "no", 6, 1), (4, "a b", 60000, 1)], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
    assert run_report(docs).where("runs_sha256 IS NULL OR collapsed_sha256 IS NULL").count() == 0


def test_strongest_run_compares_exactly(spark):
    runs = [[(9, 8, 2), (5, 12, 3), (1, 41, 10)], [(0, 4 * 10**9 + 1, 10**9), (5, 4, 1)], []]
    df = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start:long,length:long,period:long>>")
    assert [r[0] and tuple(r[0]) for r in df.select(strongest_run(F.col("runs"))).collect()] == [(1, 41, 10), (0, 4 * 10**9 + 1, 10**9), None]
