"""Surrogate keys and parent sampling.

Both rest on a dense global index: rows sorted by a key get positions
0, 1, 2, ... without gaps. A window ``row_number()`` without PARTITION BY would
send every row to a single task; instead the rows are range-partitioned and
sorted (``orderBy``), each partition numbers its own rows, and a table of
per-partition offsets (one row per partition, so its size is bounded by the
partition count) is broadcast to turn local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

_PID = "_rf_pid"
_MID = "_rf_mid"


def dense_index_counted(df: DataFrame, order_by: list[str | Column], index_col: str = "_idx",
                        start: int = 0) -> tuple[DataFrame, int]:
    """``dense_index`` that also returns the number of rows."""
    shared_dir(df.sparkSession)
    staged = (
        df.orderBy(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition reaches the driver: the offsets table is bounded by the partition count.
    counts = sorted(
        (r[_PID], r["_n"], r["_base"])
        for r in staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_base")).collect()
    )
    offsets, total = [], 0
    for pid, n, base in counts:
        offsets.append((pid, base, total))
        total += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, f"{_PID} int, _base long, _offset long")
    indexed = (
        staged.join(F.broadcast(table), _PID)
        .withColumn(index_col, (F.lit(start) + F.col("_offset") + F.col(_MID) - F.col("_base")).cast("bigint"))
        .drop(_PID, _MID, "_base", "_offset")
    )
    return indexed, total


def dense_index(df: DataFrame, order_by: list[str | Column], index_col: str = "_idx", start: int = 0) -> DataFrame:
    """Add ``index_col`` = start + position of the row in ``order_by`` order.

    Rows equal in ``order_by`` take consecutive positions in an unspecified order.
    The sorted rows are checkpointed to the shared checkpoint folder so that the
    per-partition counts and the numbered rows come from the same materialised
    partitions, even if a task is retried.
    """
    return dense_index_counted(df, order_by, index_col, start)[0]


def max_key(df: DataFrame, key: str) -> int:
    """Largest key in use, 0 for an empty table (a scalar aggregate, partial on every task)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_identity(
    df: DataFrame, key: str, order_by: list[str | Column], existing: DataFrame | None = None, start: int = 1
) -> DataFrame:
    """Dense surrogate keys that continue the keys already in ``existing``.

    New keys are m+1, m+2, ... in ``order_by`` order, m being the largest
    existing key (``start - 1`` when there is none).
    """
    first = max(max_key(existing, key) + 1, start) if existing is not None else start
    return dense_index(df, order_by, key, first)


def sample_foreign_key(child: DataFrame, parent_keys: DataFrame, key: str, draw: Column, out_col: str | None = None) -> DataFrame:
    """Give each child row a parent key drawn uniformly, with replacement, from all parents.

    Parents are ranked 0..n-1 by key (gaps in the keys do not matter) and each
    child joins the parent whose rank is ``draw % n``. The draw is uniform, so
    the join is evenly spread whatever the parent keys look like.
    """
    out_col = out_col or key
    parents = parent_keys.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    ranked, n = dense_index_counted(parents, ["_pk"], "_rank")
    if n == 0:
        raise ValueError(f"cannot draw {out_col}: the parent table has no keys")
    base = child.drop(out_col) if out_col in child.columns else child
    with_rank = base.withColumn("_rank", (draw % F.lit(n)).cast("bigint"))
    return with_rank.join(ranked, "_rank").drop("_rank").withColumnRenamed("_pk", out_col)
