"""A wide orders table for analysts, kept up to date month by month.

Every order stands there with its store and customer and the latest stamp among the three.
The table is stored by order month. A run looks up which months hold an order that changed,
in itself or through its store or customer, since the last run's watermark, and writes only
these anew. The watermark moves last, so a run that was stopped is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import month_start
from ..sources.tables import path_exists, timestamp_ntz_literal

MONTH = "mes"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how a null partition value is named on disk
MART_COLUMNS = ["id_pedido", "mes", "data_pedido", "valor_total", "status", "id_loja", "nome_loja", "cidade", "estado",
                "id_cliente", "data_cadastro", "atualizado_em"]


def wide_orders(pedidos: DataFrame, lojas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Each order with its store and customer; a reference that is null or names no row leaves their columns null."""
    stores = lojas.select("id_loja", "nome_loja", "cidade", "estado", F.col("updated_at").alias("_loja_em"))
    customers = clientes.select("id_cliente", "data_cadastro", F.col("updated_at").alias("_cliente_em"))
    joined = pedidos.join(stores, "id_loja", "left").join(customers, "id_cliente", "left")
    return joined.withColumn(MONTH, month_start("data_pedido")).withColumn(
        "atualizado_em", F.greatest("updated_at", "_loja_em", "_cliente_em")).select(*MART_COLUMNS)


class OrderMart:
    """The wide table under ``root``, fed from the three stored tables."""

    def __init__(self, spark: SparkSession, root: str, pedidos: DataFrame, lojas: DataFrame, clientes: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.pedidos, self.lojas, self.clientes = pedidos, lojas, clientes

    @property
    def path(self) -> str:
        return f"{self.root}/pedidos_amplos"

    @property
    def marks(self) -> str:
        return f"{self.root}/marcas"

    def read(self) -> DataFrame:
        wide = wide_orders(self.pedidos, self.lojas, self.clientes).schema
        by_month = T.StructType([f for f in wide.fields if f.name != MONTH] + [wide[MONTH]])
        return self.spark.read.schema(by_month).parquet(self.path).select(*MART_COLUMNS)

    def watermark(self) -> dt.datetime | None:
        """The latest stamp that the table holds; None before the first run."""
        if not path_exists(self.spark, self.marks):
            return None
        return self.spark.read.parquet(self.marks).agg(F.max("marca")).first()[0]

    def _record(self, mark: dt.datetime | None) -> None:
        if mark is not None:
            self.spark.range(1).select(F.expr(timestamp_ntz_literal(mark)).alias("marca")).write.mode("append").parquet(self.marks)

    def _write(self, rows: DataFrame) -> None:
        # A month is written by as many tasks as its size asks for, not by all.
        rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(self.path)

    def build(self, until: dt.datetime | None = None) -> None:
        """Write the table from nothing, or only the orders with no stamp after ``until``."""
        rows = wide_orders(self.pedidos, self.lojas, self.clientes)
        if until is not None:
            rows = rows.where(F.col("atualizado_em") <= F.expr(timestamp_ntz_literal(until)))
        self._write(rows)
        self._record(until or self.read().agg(F.max("atualizado_em")).first()[0])

    def changed_months(self, since: dt.datetime) -> list[dt.date | None]:
        """Months, null included, that hold or held an order with a stamp after ``since``. There are few, whatever the table's size."""
        newer = F.col("updated_at") > F.expr(timestamp_ntz_literal(since))
        orders = self.pedidos.select("id_pedido", "id_loja", "id_cliente", month_start("data_pedido").alias(MONTH), "updated_at")
        own = orders.where(newer)
        moved = self.read().select("id_pedido", MONTH).join(own.select("id_pedido"), "id_pedido", "left_semi")
        found = own.select(MONTH).union(moved.select(MONTH))
        for parent, key in ((self.lojas, "id_loja"), (self.clientes, "id_cliente")):
            found = found.union(orders.join(parent.where(newer).select(key), key, "left_semi").select(MONTH))
        return [r[0] for r in found.distinct().collect()]

    def sync(self) -> list[dt.date | None]:
        """Bring in all that was stamped after the watermark; returns the months written anew."""
        since = self.watermark()
        if since is None:
            raise ValueError("the table has no watermark yet; build it first")
        months = self.changed_months(since)
        if not months:
            return []
        orders = self.pedidos.where(_is_one_of(month_start("data_pedido"), months))
        rows = wide_orders(orders, self.lojas, self.clientes)
        self._write(rows)
        left = {r[0] for r in orders.select(month_start("data_pedido")).distinct().collect()}
        for month in set(months) - left:  # its last order moved to another month
            rows.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{self.path}/{MONTH}={month or NO_MONTH}")
        self._record(self.read().where(_is_one_of(F.col(MONTH), months)).agg(F.max("atualizado_em")).first()[0])
        return months


def _is_one_of(column: Column, months: list[dt.date | None]) -> Column:
    hit = column.isin([m for m in months if m is not None])
    return F.coalesce(hit, F.lit(None in months))
