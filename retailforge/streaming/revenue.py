"""Paid revenue per store, kept current while order changes arrive.

What an order adds to its store's totals is withdrawn when a later change replaces it. For
that, each micro-batch writes down the changes that it put in force, and looks up those of the
micro-batches before it; a late or redelivered change is not later than the one in force and has
no effect. Each micro-batch writes the complete totals as one new partition, which becomes visible
at once, so readers always see the totals after a whole micro-batch. Only partitions of earlier
micro-batches are read, so a replayed one gives the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_paid
from ..operators.audit import split_by_width
from ..sources.tables import path_exists
from ..spec import ORDERS
from .files import arriving_files

#: What a changed order counts now and counted before; the latter is null for its first change.
IN_FORCE = ("id_pedido long, alterado_em timestamp_ntz, id_alteracao long, pago long, centavos long, "
            "pago_antes long, centavos_antes long, epoch long")
TOTALS = "id_loja long, pedidos_pagos long, receita_paga decimal(20,2), epoch long"


def paid_share(prefix: str = "") -> list[Column]:
    """1 and the amount in cents for a paid order, else 0 and 0."""
    paid = is_paid("status")
    cents = (F.coalesce("valor_total", F.lit(0)) * 100).cast("long")
    return [paid.cast("long").alias(f"{prefix}pago"), F.when(paid, cents).otherwise(0).alias(f"{prefix}centavos")]


def put_in_force(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each order's latest of ``changes``, if it is newer than all in ``earlier``, with what it replaces."""
    change = F.struct("alterado_em", "id_alteracao", "pago", "centavos")
    both = changes.select("id_pedido", change.alias("agora"), F.lit(None).alias("antes")).union(
        earlier.select("id_pedido", F.lit(None), change))
    latest = both.groupBy("id_pedido").agg(F.max("agora").alias("agora"), F.max("antes").alias("antes"))
    made = lambda side: F.struct(f"{side}.alterado_em", f"{side}.id_alteracao")
    newer = F.col("agora").isNotNull() & (F.col("antes").isNull() | (made("agora") > made("antes")))
    return latest.where(newer).select("id_pedido", "agora.*", F.col("antes.pago").alias("pago_antes"), F.col("antes.centavos").alias("centavos_antes"))


class RevenueStream:
    """The totals under ``root``, from the orders as stored when it first starts and the changes since."""

    def __init__(self, spark: SparkSession, root: str, feed_schema: T.StructType, pedidos: DataFrame):
        self.spark, self.root, self.feed_schema = spark, root.rstrip("/"), feed_schema
        self.orders = pedidos.select("id_pedido", "id_loja", *paid_share("_"))

    @property
    def totals_path(self) -> str:
        return f"{self.root}/totais"

    @property
    def in_force_path(self) -> str:
        return f"{self.root}/em_vigor"

    def _write_epoch(self, rows: DataFrame, path: str, epoch: int) -> None:
        rows.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)

    def _in_force(self) -> DataFrame:
        if not path_exists(self.spark, self.in_force_path):
            return self.spark.createDataFrame([], IN_FORCE)
        return self.spark.read.schema(IN_FORCE).parquet(self.in_force_path)

    def _write(self, counted: DataFrame, epoch: int) -> None:
        """Add up (id_loja, pago, centavos) and write the totals as those of ``epoch``."""
        totals = counted.groupBy("id_loja").agg(
            F.sum("pago").alias("pedidos_pagos"), (F.sum("centavos").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("receita_paga"))
        self._write_epoch(totals, self.totals_path, epoch)

    def _settle(self, changes: DataFrame, epoch: int) -> None:
        self._write_epoch(put_in_force(changes, self._in_force().where(F.col("epoch") < epoch)), self.in_force_path, epoch)
        replaced = self._in_force().where(F.col("epoch") == epoch)
        low, high = replaced.agg(F.min("id_pedido"), F.max("id_pedido")).first()
        earlier = self._totals(before=epoch).select("id_loja", F.col("pedidos_pagos").alias("pago"), (F.col("receita_paga") * 100).cast("long").alias("centavos"))
        # The range lets the scan skip the files and row groups of orders that did not change.
        touched = self.orders.where(F.col("id_pedido").between(low, high)).join(replaced, "id_pedido")
        self._write(earlier.unionByName(touched.select("id_loja", *[
            (F.col(c) - F.coalesce(f"{c}_antes", f"_{c}")).alias(c) for c in ("pago", "centavos")])), epoch)

    def _writer(self, source_path: str, max_files_per_trigger: int | None):
        if not path_exists(self.spark, f"{self.totals_path}/epoch=-1"):
            self._write(self.orders.select("id_loja", F.col("_pago").alias("pago"), F.col("_centavos").alias("centavos")), -1)
        feed = arriving_files(self.spark, self.feed_schema, source_path, max_files_per_trigger)
        accepted, _ = split_by_width(feed, {"status": ORDERS.widths["status"]})
        changes = accepted.select("id_pedido", "alterado_em", "id_alteracao", *paid_share())
        return changes.writeStream.foreachBatch(self._settle).option("checkpointLocation", f"{self.root}/checkpoint")

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Count in every change file available now."""
        self._writer(source_path, max_files_per_trigger).trigger(availableNow=True).start().awaitTermination()

    def start(self, source_path: str, every: str = "1 minute", max_files_per_trigger: int = 10):
        """Keep counting as files land; returns the running query."""
        return self._writer(source_path, max_files_per_trigger).trigger(processingTime=every).start()

    def _totals(self, before: int | None = None) -> DataFrame:
        written = self.spark.read.schema(TOTALS).parquet(self.totals_path)
        if before is not None:
            written = written.where(F.col("epoch") < before)
        return written.where(F.col("epoch") == written.agg(F.max("epoch")).first()[0]).drop("epoch")

    def totals(self) -> DataFrame:
        """(id_loja, pedidos_pagos, receita_paga) after the last whole micro-batch; readable while the stream runs."""
        return self._totals()
