"""Operators over an ordered change feed (one row per delivered change)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import dense_index
from .scan import min_over_later

_STRETCH_BITS = 20


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change: redeliveries are identical copies of the whole row.

    ``distinct`` groups by every column, all of them keys of a hash
    aggregation; keeping the first copy per change id would need a sort-based
    aggregation for the string columns.
    """
    return feed.distinct()


def latest_changes(changes: DataFrame, entity: str = "id_pedido", order: tuple[str, ...] = ("alterado_em", "id_alteracao"),
                   values: tuple[str, ...] = ("status", "valor_total")) -> DataFrame:
    """The last change of each entity and how many changes it had.

    ``max`` over a struct ordered (time, id) is a partial aggregation, so an
    entity with a huge number of changes is reduced on every map task before the
    shuffle instead of being gathered in one place.
    """
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])).alias("_last")
    return changes.groupBy(entity).agg(last, F.count(F.lit(1)).alias("alteracoes")).select(
        entity, *[F.col(f"_last.{c}").alias(c) for c in (*order, *values)], "alteracoes"
    )


def sequence_changes(changes: DataFrame, entity: str = "id_pedido", order: tuple[str, ...] = ("alterado_em", "id_alteracao"),
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Number each entity's changes 1, 2, ... in ``order`` and attach what follows each of them.

    Adds ``versao`` (position within the entity), ``has_next``, ``next_at`` (time of
    the entity's next change, NULL for the last) and ``next_<column>`` for each column
    in ``carry``. Positions come from a global range-partitioned sort. The position of
    an entity's first change is looked up by entity and stretch of positions, so even
    an entity with most of all changes meets no more than a stretch of them in one task.
    """
    indexed = dense_index(changes, [entity, *order], "_g").withColumn("_stretch", F.shiftright("_g", _STRETCH_BITS))
    ends = indexed.groupBy(entity).agg(F.min("_g").alias("_g0"), F.max("_g").alias("_g1"))
    first = ends.select(entity, "_g0", F.explode(F.sequence(F.shiftright("_g0", _STRETCH_BITS), F.shiftright("_g1", _STRETCH_BITS))).alias("_stretch"))
    follow = {"next_at": order[0], **{f"next_{c}": c for c in carry}}
    successor = indexed.select(
        (F.col("_g") - 1).alias("_g"), F.col(entity).alias("_next_entity"), *[F.col(c).alias(f"_{name}") for name, c in follow.items()])
    joined = indexed.join(first, [entity, "_stretch"]).join(successor, "_g", "left").withColumn(
        "has_next", F.coalesce(F.col("_next_entity") == F.col(entity), F.lit(False)))
    return joined.select(
        *changes.columns, (F.col("_g") - F.col("_g0") + 1).cast("int").alias("versao"), "has_next",
        *[F.when(F.col("has_next"), F.col(f"_{name}")).alias(name) for name in follow])


def overtaken_changes(changes: DataFrame, entity: str = "id_pedido", time_col: str = "alterado_em",
                      change_id: str = "id_alteracao") -> DataFrame:
    """Changes that arrived after a later-made change of the same entity.

    For each change, the smallest id among same-entity changes made strictly
    later; if that id is smaller than the change's own, an earlier arrival
    overtook it. The running minimum is a skew-safe scan over a global sort.
    """
    scanned = min_over_later(changes, entity, time_col, change_id, "ultrapassada_por")
    return scanned.where(F.col("ultrapassada_por") < F.col(change_id))
