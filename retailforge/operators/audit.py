"""Insert and update stamps.

``stamp_default`` fills the insert stamp a column default would give;
``update_with_touch`` applies changed values and restamps every changed row,
as an AFTER UPDATE trigger does: rows are restamped even when no value differs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import too_long
from ..functions.timeutil import now_stamp, stamp_literal


def stamp_default(df: DataFrame, column: str = "updated_at", now: str | dt.datetime | None = None) -> DataFrame:
    """Add ``column`` = now cut to milliseconds when the column is absent.

    A column that is present, NULLs included, is left as it is (a default
    applies to omitted columns only).
    """
    if column in df.columns:
        return df
    value: Column = stamp_literal(now) if now is not None else now_stamp()
    return df.withColumn(column, value)


def split_by_width(changes: DataFrame, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Changes that fit the declared widths, and those refused because a value is too wide.

    A refused change is refused whole, with all its values, and alone: the others stay in
    force, as when a database refuses one UPDATE statement and goes on with the next.
    """
    wide = reduce(lambda a, b: a | b, [too_long(c, w) for c, w in widths.items()])
    return changes.where(~wide), changes.where(wide)


def update_with_touch(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    columns: list[str],
    now: str | dt.datetime | None = None,
    stamp: str = "updated_at",
    unique_changes: bool = False,
) -> DataFrame:
    """Set ``columns`` of matched target rows to the values in ``changes``.

    ``changes`` holds at most one row per key (checked unless the caller
    guarantees it with ``unique_changes``), without values too wide for the
    table (``split_by_width`` takes them out); a NULL there sets NULL. Matched
    rows get ``stamp`` = now; other rows are untouched; keys absent from the
    target add no row.
    """
    if not unique_changes:
        dup = changes.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError(f"more than one change for the same {key}")
    new = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    value = stamp_literal(now) if now is not None else now_stamp()
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    set_to = {**{c: F.col(f"_new_{c}") for c in columns}, stamp: value}
    return target.join(new, key, "left").select(
        *[F.when(hit, set_to[c]).otherwise(F.col(c)).alias(c) if c in set_to else F.col(c) for c in target.columns])
