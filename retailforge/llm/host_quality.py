"""Judge documents by their own text and by the record of the host they come from."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.parquet import read_table
from .stored import stored
from .words import slices, split_words, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
SURE = 0.99  # chance that a host fails more often than usual, from which on it is distrusted


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def mostly_symbols() -> Column:
    """More than one symbol in four words: junk wherever it comes from, even if all hosts have such texts."""
    return F.col("n_symbols") * 4 > F.col("n_words")


def strict_rules() -> dict[str, Column]:
    """Signs of junk that a clean text may show now and then; they count where the host has a bad record."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "word_length": ~(F.col("word_chars") / words).between(3, 10),
        "dup_lines": F.col("n_dup_lines") * 20 > F.col("n_words"),
    }


def measure_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text: words, their characters, symbols ``#*$%&|<>``, lines
    equal to an earlier line, and words within three-word windows that the text repeats.

    Null and empty texts measure 0. Existing columns of these names are replaced.
    """
    df = df.drop(*MEASURES)
    schema = T.StructType([*df.schema.fields, *[T.StructField(name, T.LongType()) for name in MEASURES]])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 1 << 20):
            words = split_words(batch[text_col])
            rows, n = words.rows, len(batch)
            hashes, at = windows(words, 3)
            _, index, times = np.unique(hashes + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
            twice = at[times[index] > 1]
            edge = np.zeros(len(rows) + 1, np.int32)
            edge[twice] += 1
            edge[twice + 3] -= 1
            per_row = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][words.offsets])
            covered = np.zeros(len(words.data) + 1, np.int8)
            covered[words.starts] += 1
            covered[words.ends] -= 1
            in_word = np.cumsum(covered[:-1], dtype=np.int8) > 0
            lines = []
            for a, b in zip(words.offsets, words.offsets[1:], strict=False):
                own = [x for x in words.data[a:b].tobytes().split(b"\n") if x and not x.isspace()]
                lines.append(len(own) - len(set(own)))
            found = [np.bincount(rows, minlength=n), per_row(in_word & (words.data & 0xC0 != 0x80)), per_row(SYMBOLS[words.data]),
                     np.array(lines, np.int64), np.bincount(rows[np.cumsum(edge[:-1]) > 0], minlength=n)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x.astype(np.int64)) for x in found]],
                                             names=[*batch.schema.names, *MEASURES])

    return df.mapInArrow(measure, schema)


def distrusted_hosts(measured: DataFrame, host_col: str = "source", sure: float = SURE) -> DataFrame:
    """Hosts that, with a chance of ``sure`` or more, fail some rule more often than is usual among hosts.

    Failures are summed per host and rule. The prior of each rule is a beta distribution
    fitted to the mean and variance of all hosts' rates; a host's own failures update it. So a
    host with few documents stays close to the mean and uncertain, while one with many is judged
    by its own rate. The chance is taken from the normal distribution with the updated mean and
    variance. One row per host is shuffled.
    """
    rules = strict_rules() | {"base": base_failed()}
    hosts = measured.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(rule.cast("int")).alias(name) for name, rule in rules.items()])
    prior = hosts.agg(*[F.struct(F.avg(F.col(name) / F.col("n")).alias("mean"), F.coalesce(F.var_pop(F.col(name) / F.col("n")), F.lit(0.0)).alias("variance")).alias("p_" + name) for name in rules])
    worse, z = [], NormalDist().inv_cdf(sure)
    for name in rules:
        mean, variance = F.col("p_" + name)["mean"], F.col("p_" + name)["variance"]
        # Method of moments; hosts that hardly differ give a strong prior.
        strength = F.least(F.lit(1e6), F.greatest(F.lit(1.0), mean * (1 - mean) / F.greatest(variance, F.lit(1e-12)) - 1))
        rate = (F.col(name) + mean * strength) / (F.col("n") + strength)
        worse.append(rate - z * F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1)) > mean)
    return hosts.join(F.broadcast(prior)).where(reduce(or_, worse)).select(F.col(host_col).alias("__host"))


def judge_documents(df: DataFrame, host_col: str = "source", text_col: str = "text", sure: float = SURE) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    A document goes if its text fails the base rules or is full of symbols, or if its host
    is distrusted and the text shows any sign of junk; a clean text stays whatever its host.
    Rows without a host are judged by their text alone. Texts are read twice, once for the hosts'
    record and once for the verdicts, which costs less than storing them in between.
    Only distrusted hosts' names are joined, written out first so that a host with very many
    documents makes no task of its own.
    """
    measured = measure_texts(df.drop("base_failed", "kept"), text_col)
    bad = stored(distrusted_hosts(measure_texts(df.select(host_col, text_col), text_col), host_col, sure), "hosts")
    junk = base_failed() | mostly_symbols()
    for rule in strict_rules().values():
        junk = junk | (F.col("__host").isNotNull() & rule)
    joined = measured.join(bad, F.col(host_col) == F.col("__host"), "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~junk).drop("__host")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", *MEASURES, "base_failed", "kept")
