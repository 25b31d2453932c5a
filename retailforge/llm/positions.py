"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, group: str, cell: str, order_by: list[Column], out: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... by ``cell`` and then ``order_by``.

    No task sees a whole group: rows are numbered within their (group, cell), and
    the counts of a group's earlier cells are added. Choose cells small enough for
    one task. ``group`` and ``cell`` must not be null.
    """
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy(group, cell).agg(F.count(F.lit(1)).alias("__n")).select(
        group, cell, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy(group, cell).orderBy(*order_by))
    return df.withColumn("__own", own).join(cells, [group, cell]).withColumn(
        out, F.col("__before") + F.col("__own") - 1).drop("__before", "__own")
