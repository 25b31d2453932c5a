"""Write-time rules: widths, amount range, keys and references.

Each rule becomes a boolean column; the names of the rules a row breaks are
gathered into a sorted array, so one projection checks every rule at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import beyond_amount_limit
from ..functions.text import too_long
from ..spec import LONG_RULE


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition is true (empty array when none)."""
    named = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*named)))


def amount_rule(rounded: Column, name: str = "valor_fora_do_limite") -> tuple[str, Column]:
    return (name, beyond_amount_limit(rounded))


def with_parent_flag(df: DataFrame, column: str, parent_keys: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag`` = true when a non-NULL ``column`` matches no parent key.

    Every row is kept once. Only the distinct references meet the parents; the few that name
    none come back to the rows, small enough as a rule to be sent to every task. So a parent
    that very many rows name makes no task larger than the others.
    """
    missing = check_foreign_key(df.select(column).distinct(), column, parent_keys, parent_key).withColumn(flag, F.lit(True))
    return df.join(missing, column, "left").select(*df.columns, F.coalesce(flag, F.lit(False)).alias(flag))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key`` (orphans).

    The parents are joined as they are: any step in between would keep Spark from splitting
    the rows of a parent that very many name.
    """
    return child.where(F.col(column).isNotNull()).join(parent.select(F.col(key).alias(column)), column, "left_anti").select(*child.columns)


def check_primary_key(new: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL or would occur more than once, with their count."""
    keys = new.select(key)
    if existing is not None:
        keys = keys.unionByName(existing.select(key))
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias("vezes")).where(F.col(key).isNull() | (F.col("vezes") > 1))


def conform_schema(df: DataFrame, spec) -> DataFrame:
    """Coerce ``df`` to a declared table and add ``violacoes`` with the rules each row breaks.

    Values are converted with ``try_cast`` (a value that does not fit becomes
    NULL and is reported as ``<column>_tipo``); strings wider than their
    declared width are reported with the table's width rule names; a one-
    character CHAR(2) value is padded with a space; NOT NULL columns report
    ``<column>_nulo``.
    """
    out, rules = [], []
    for field in spec.schema.fields:
        c = field.name
        if c not in df.columns:
            out.append(F.lit(None).cast(field.dataType).alias(c))
            if c in spec.not_null:
                rules.append((f"{c}_nulo", F.lit(True)))
            continue
        src = F.col(c)
        converted = src if df.schema[c].dataType == field.dataType else F.expr(f"try_cast(`{c}` AS {field.dataType.simpleString()})")
        rules.append((f"{c}_tipo", src.isNotNull() & converted.isNull()))
        if c in spec.widths:
            rules.append((LONG_RULE.get(c, f"{c}_longo"), too_long(converted, spec.widths[c])))
            if c == "estado":
                trimmed = F.rtrim(converted)
                converted = F.when(F.char_length(trimmed) == 1, F.concat(trimmed, F.lit(" "))).otherwise(converted)
        if c in spec.not_null:
            rules.append((f"{c}_nulo", src.isNull()))
        out.append(converted.alias(c))
    return df.select(*out, violations(rules).alias("violacoes"))
