"""The order change feed applied continuously.

A streaming aggregation keeps, per order, the greatest (alterado_em,
id_alteracao) change seen so far, in the checkpointed state store: a late
change older than the one applied cannot win, and a redelivered change is the
same maximum again. Each micro-batch's updated orders are written, stamped,
as that epoch's partition of a ``latest`` table (replays rewrite the same
partition); the current orders table is the stored rows joined with the
newest entry per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.audit import split_by_width
from ..sources.tables import path_exists
from ..spec import ORDERS
from .files import arriving_files

LATEST_SCHEMA = T.StructType([
    T.StructField("id_pedido", T.LongType()),
    T.StructField("alterado_em", T.TimestampNTZType()),
    T.StructField("id_alteracao", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("valor_total", T.DecimalType(10, 2)),
    T.StructField("aplicado_em", T.TimestampNTZType()),
    T.StructField("epoch", T.LongType()),
])


class ChangeStream:
    def __init__(self, spark: SparkSession, root: str, feed_schema: T.StructType):
        self.spark, self.root, self.feed_schema = spark, root.rstrip("/"), feed_schema

    @property
    def latest_path(self) -> str:
        return f"{self.root}/latest"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _write_epoch(self, updated: DataFrame, epoch: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stamp = F.lit(now.isoformat(sep=" ", timespec="milliseconds")).cast("timestamp_ntz")
        out = updated.select(
            "id_pedido", "last.alterado_em", "last.id_alteracao", "last.status", "last.valor_total",
            stamp.alias("aplicado_em"), F.lit(epoch).cast("long").alias("epoch"),
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.latest_path)

    def _writer(self, source_path: str, max_files_per_trigger: int | None):
        feed = arriving_files(self.spark, self.feed_schema, source_path, max_files_per_trigger)
        feed, _ = split_by_width(feed, {"status": ORDERS.widths["status"]})
        newest = feed.groupBy("id_pedido").agg(
            F.max(F.struct("alterado_em", "id_alteracao", "status", "valor_total")).alias("last")
        )
        return (
            newest.writeStream.outputMode("update")
            .foreachBatch(lambda df, epoch: self._write_epoch(df, epoch))
            .option("checkpointLocation", self.checkpoint)
        )

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Apply every change file available now."""
        self._writer(source_path, max_files_per_trigger).trigger(availableNow=True).start().awaitTermination()

    def start(self, source_path: str, every: str = "1 minute", max_files_per_trigger: int = 10):
        """Keep applying changes as files land; returns the running query."""
        return self._writer(source_path, max_files_per_trigger).trigger(processingTime=every).start()

    def latest(self) -> DataFrame:
        if not path_exists(self.spark, self.latest_path):
            return self.spark.createDataFrame([], LATEST_SCHEMA).drop("epoch")
        rows = self.spark.read.schema(LATEST_SCHEMA).parquet(self.latest_path).withColumn("_first", -F.col("epoch"))
        # The newest change per order. An epoch that only saw older changes of an order
        # emits the same change again; the earliest epoch holding it keeps its apply time.
        best = F.max(F.struct("alterado_em", "id_alteracao", "_first", "status", "valor_total", "aplicado_em")).alias("b")
        return rows.groupBy("id_pedido").agg(best).select(
            "id_pedido", "b.alterado_em", "b.id_alteracao", "b.status", "b.valor_total", "b.aplicado_em"
        )

    def current(self, pedidos: DataFrame) -> DataFrame:
        """pedidos with every changed order set to its newest applied change."""
        latest = self.latest().select(
            "id_pedido", F.col("status").alias("_s"), F.col("valor_total").alias("_v"),
            F.col("aplicado_em").alias("_t"), F.lit(True).alias("_hit"),
        )
        j = pedidos.join(latest, "id_pedido", "left")
        return j.select(
            "id_pedido", "id_cliente", "id_loja", "data_pedido",
            F.when(F.col("_hit"), F.col("_v")).otherwise(F.col("valor_total")).alias("valor_total"),
            F.when(F.col("_hit"), F.col("_s")).otherwise(F.col("status")).alias("status"),
            F.when(F.col("_hit"), F.col("_t")).otherwise(F.col("updated_at")).alias("updated_at"),
        )
