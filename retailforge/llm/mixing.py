"""Mix sources to target shares by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.parquet import read_table
from .positions import with_positions
from .words import WORD

WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MOST_COPIES = 2
CELL_ROWS = 1_000_000


def source_targets(sizes: DataFrame, volume: float = VOLUME, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size): what the mix should take from each source.

    Sources in order of their code points, null last, weigh ``weights``, repeating.
    Together they take ``volume`` times all sizes; none takes more than ``most`` times
    its own size, and what it leaves goes to the others by weight. One row per source,
    so the windows below are small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(order) - 1) % len(weights)]
    # Filling sources in order of when their caps bind, the level is set by the first whose cap does not.
    binds = Window.orderBy("binds_at", F.col("source").asc_nulls_last())
    before, after = binds.rowsBetween(Window.unboundedPreceding, -1), binds.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("binds_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(volume) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("binds_at"), F.col("level")),
                                      F.when(F.col("level") <= F.col("binds_at"), F.col("binds_at"))).over(everything))
        .withColumn("target", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))))
        .drop("weight", "cap", "binds_at", "level")
    )


def mix_sources(df: DataFrame, size: Column, source: Column, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Systematic sampling: every row of a source is expected target / source_size times.
    The expectations are summed along the source in order of size, one random offset is
    added, and a row is taken once for each whole number its own step crosses. So the
    taken sizes come within about one document of the target, and no row is taken more
    than ``ceil`` of its expectation, two at most. Reruns agree.

    A null source is a source of its own. Rows of size 0 (empty and null texts) add
    nothing to any size but are taken alike. Existing columns of the added names are
    replaced. Equal rows are told apart only by their order, which changes no total.
    """
    added = ["size", "source_size", "target", "copies"]
    base = df.select(size.cast("long").alias("__size"), source.alias("__name"), F.struct("*").alias("__row"))
    cells = 1 + df.count() // CELL_ROWS
    tie = F.xxhash64(F.lit(seed), "__row")
    base = base.withColumn("__source", F.coalesce(F.concat(F.lit("="), "__name"), F.lit(""))).withColumn(
        "__cell", F.floor(F.log2(F.col("__size") + 1) * 8) * cells + F.pmod(tie, F.lit(cells)))
    sizes = base.groupBy("__source", F.col("__name").alias("source")).agg(F.sum("__size").alias("source_size"))
    targets = source_targets(sizes).drop("source")
    placed = with_positions(base, "__source", "__cell", [F.col("__size"), tie], "__at").join(targets, "__source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1024)) / F.lit(1024.0)
    crossed = F.floor((F.col("__at") + 1) * rate + offset) - F.floor(F.col("__at") * rate + offset)
    kept = [F.col("__row")[name].alias(name) for name in df.columns if name.lower() not in added]
    return placed.select(*kept, F.col("__size").alias("size"), "source_size", "target", crossed.alias("copies"))


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it, repeats counted."""
    docs = checkpointed(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("words")))
    return mix_sources(docs, F.col("words"), F.col("source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
