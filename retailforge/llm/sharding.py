"""Deal rows into shards of equal counts in uniformly random order."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.parquet import read_table
from .positions import with_positions

SHARDS = 24
_LOCAL_BITS = 33  # monotonically_increasing_id() keeps the row's number within its partition in the low 33 bits


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, taken without return from ``good`` and ``bad`` ones.

    Inverts the distribution over twelve standard deviations around its mode; numpy's
    own sampler stops at a thousand million balls.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = 12 * math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(1, total - 1)) + 12
    low, high = max(low, int(mode - spread)), min(high, int(mode + spread))
    x = np.arange(low, high, dtype=np.float64)
    # Ratios of neighbouring chances, summed as logarithms.
    step = np.log(good - x) + np.log(drawn - x) - np.log(x + 1) - np.log(bad - drawn + x + 1)
    chance = np.r_[0.0, np.cumsum(step)]
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right").clip(0, high - low))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard in a uniformly random permutation.

    ``rows``: the partitions' row counts. Column sums, the shard sizes, differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, left in enumerate(rows):
        others = sum(room)
        for j in range(shards):
            others -= room[j]
            matrix[i, j] = draw_hypergeometric(rng, room[j], others, left)
            left -= matrix[i, j]
        room = [r - int(n) for r, n in zip(room, matrix[i], strict=True)]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (the row's place in it, from 0) for a uniform shuffle.

    Shard sizes differ by one row at most. Each partition permutes its rows locally;
    how many go to each shard is drawn exactly beforehand, from partition counts alone;
    after the exchange each shard's rows are permuted again. Existing columns named
    ``shard`` or ``slot`` are replaced. Equal rows, nulls included, are dealt like any
    others; an empty table stays empty. Columns must be hashable (no maps).

    The matrix has one row per shuffle partition and one column per shard, so what
    reaches the driver and is broadcast depends on settings, not on the data.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.select(F.struct("*").alias("__row")).repartition(blocks)
    local = checkpointed(
        spread.sortWithinPartitions(F.xxhash64(F.lit(seed), "__row")).withColumn("__at", F.monotonically_increasing_id()))
    block, place = F.shiftright("__at", _LOCAL_BITS), F.col("__at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted(local.groupBy(block.alias("block")).count().collect())
    ends = np.cumsum(communication_matrix([r["count"] for r in counts], shards, seed), axis=1)
    table = json.dumps([{"__block": r["block"], "__ends": e.tolist()} for r, e in zip(counts, ends, strict=True)])
    sent = spark.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<__block:bigint,__ends:array<bigint>>>")))
    dealt = local.withColumn("__block", block).join(F.broadcast(sent), "__block").select(
        "__row", "__at", F.size(F.filter("__ends", lambda end: end <= place)).alias("shard"))
    order = F.xxhash64(F.lit(seed + 1), "__at")
    cells = max(1, blocks // shards)
    dealt = dealt.withColumn("__cell", F.pmod(order, F.lit(cells)))
    placed = with_positions(dealt, "shard", "__cell", [order, F.col("__at")], "slot")
    return placed.select("__row.*", "shard", "slot")


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and slot, with its size (UTF-8 bytes and 8 more) and its text's CRC-32 (a null text counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
