"""What each of several text filters removes, for every order in which they can run.

Five filters judge whole texts. Each document's failures become one number, a bit per filter;
how many documents of a part (a source) share a number tells, without going back to the texts,
what every filter removes at every place in every order.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.parquet import read_table
from .words import SPACES

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: In their letters' order: too short, repetitive, shouting, markup characters, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MEASURES = ["n", "good", "toxic"]


def text_failures(text: Column) -> Column:
    """The bits of the filters A to D that a text fails; the text must not be null."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """Ids of rows (id, text) whose exact text a row with a smaller id also holds.

    Texts meet by their hash and are then compared in full. Only texts that occur again stand
    on the other side, each once with its smallest id, so very many copies make no pairs. They
    are written out first: that lets Spark split the copies of one text among tasks.
    """
    hashed = docs.select("id", "text", F.xxhash64("text").alias("hash"))
    first = hashed.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    a, b = hashed.alias("a"), checkpointed(first.drop("last")).alias("b")
    same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text")) & (F.col("b.first") < F.col("a.id"))
    return a.join(b, same, "left_semi").select("id")


def failure_combinations(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, failures, n, good, toxic): documents per part and combination of failed filters.

    ``good`` and ``toxic`` count those that ``labels`` (id_col, quality, toxic) mark with 1.
    A null text counts as empty, a null part as the empty string. Rows that share an id count
    as one document, which fails what any of them fails, in the smallest of their parts; rows
    without an id count one by one, are no copies and have no labels.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(part_col, F.lit("")).alias("part"))
    judged = narrow.select("id", "part", text_failures(F.col("text")).alias("failures"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    none = F.lit(None).cast("string").alias("part")
    copies = copies_of_earlier(narrow).select("id", none, F.lit(COPY).alias("failures"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    marks = labels.select(F.col(id_col).alias("id"), none, F.lit(0).alias("failures"), *[
        F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic"))])
    known = judged.unionByName(copies).unionByName(marks).where("id IS NOT NULL").groupBy("id").agg(
        F.min("part").alias("part"), F.bit_or("failures").alias("failures"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    documents = known.where("part IS NOT NULL").drop("id").unionByName(judged.where("id IS NULL").drop("id"))
    return documents.groupBy("part", "failures").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def _steps() -> str:
    """Every filter order's steps: the filter's bit and those of the filters before it."""
    return json.dumps([
        {"filter_order": "".join(order), "step": at + 1, "own": 1 << FILTERS.index(order[at]),
         "before": sum(1 << FILTERS.index(f) for f in order[:at])}
        for order in permutations(FILTERS) for at in range(len(order))
    ])


def audit_orders(combinations: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts per combination of failures.

    ``kept``: documents left after the step; ``removed``: by it; ``redundant``: failing its
    filter but gone before; ``unique_fails``: failing no other filter; ``good_lost`` and
    ``toxic_lost``: labelled documents among the removed; ``shapley``: what the filter removes,
    summed over all orders.
    """
    full = (1 << len(FILTERS)) - 1
    # passing[m]: documents that fail none of the filters in m. A part has at most 32 combinations.
    masks = combinations.withColumn("mask", F.explode(F.sequence(F.lit(0), F.lit(full)))).where(F.col("failures").bitwiseAND(F.col("mask")) == 0)
    passing = masks.groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in MEASURES])
    parts = combinations.select("part").distinct().join(
        passing.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("mask", F.struct(*MEASURES)))).alias("passing")), "part", "left")

    def left(mask: Column | int, measure: str = "n") -> Column:
        return F.coalesce(F.try_element_at("passing", F.lit(mask) if isinstance(mask, int) else mask)[measure], F.lit(0))

    before, own = F.col("before"), F.col("own")
    after = before.bitwiseOR(own)
    removed = {m: left(before, m) - left(after, m) for m in MEASURES}
    failing = left(0) - left(own)
    others = F.lit(full) - own
    # How many orders run exactly the filters in a mask before this one.
    weight = [factorial(bin(m).count("1")) * factorial(len(FILTERS) - 1 - bin(m).count("1")) for m in range(full)]
    gains = [F.when(own.bitwiseAND(m) == 0, w * (left(m) - left(F.lit(m).bitwiseOR(own)))).otherwise(0) for m, w in enumerate(weight)]
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    return parts.select("part", "passing", F.inline(steps)).select(
        "part", "filter_order", "step", left(after).alias("kept"), removed["n"].alias("removed"), (failing - removed["n"]).alias("redundant"),
        (left(others) - left(full)).alias("unique_fails"), removed["good"].alias("good_lost"), removed["toxic"].alias("toxic_lost"),
        sum(gains, F.lit(0)).cast("long").alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from each source, in all 120 orders."""
    return audit_orders(failure_combinations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
