"""Deterministic random draws keyed by row.

A draw is a function of (seed, tag, row key) only, so a retried task or a run
with a different partitioning produces the same values. ``rand(seed)`` does not
have that property: its stream depends on the partition layout.

draw = the first 15 hex digits of md5("<seed>:<tag>:<key>") as a non-negative
60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def draw_sql(seed: int, tag: str, key_expr: str) -> str:
    """The same draw in DuckDB SQL."""
    return f"CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST({key_expr} AS VARCHAR)), 1, 15)) AS BIGINT)"


def pick(values: list[str], d: Column) -> Column:
    """One element of ``values`` chosen by the draw ``d``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (d % F.lit(len(values)) + 1).cast("int"))
