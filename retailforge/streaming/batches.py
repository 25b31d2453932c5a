"""Incoming batches ingested as a stream, appended exactly once across restarts.

Lines of one batch may arrive in several files, at any time. Every micro-batch
first lands in a staging table; then each batch it touched is checked again as a
whole, from all its lines staged so far, and its result replaced: an accepted batch
is appended, one that now holds a violation is withdrawn and goes to quarantine.
Lines keep the keys they were given first. Every write of an epoch replaces that
epoch's own partitions, and the file source's checkpoint replays an interrupted
epoch with the same files, so a restart neither loses nor repeats lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import max_key
from ..operators.keys import dense_index
from ..session import shared_dir
from ..sources.tables import RUN_COLUMN, TableStore, path_exists
from ..spec import TableSpec
from .files import arriving_files

LINE = ["id_lote", "linha"]


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


class BatchIngest:
    """State and steps of one ingestion stream, all kept under ``root``."""

    def __init__(self, store: TableStore, spec: TableSpec, root: str, raw_schema: T.StructType,
                 check: Callable[[DataFrame], DataFrame], values: list[str], stamp: Callable[[], dt.datetime]):
        self.store, self.spec, self.root = store, spec, root.rstrip("/")
        self.raw_schema, self.check, self.values, self.stamp = raw_schema, check, values, stamp
        self.spark = store.spark

    # --- locations --------------------------------------------------------------------------
    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def appended(self) -> str:
        return f"{self.root}/appended"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def settled(self) -> str:
        return f"{self.root}/settled"

    @property
    def base_top(self) -> str:
        return f"{self.root}/base_top"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _staged(self) -> DataFrame:
        schema = T.StructType(self.raw_schema.fields + [T.StructField("epoch", T.LongType())])
        return self._read(self.staging, schema)

    _SETTLED = T.StructType([
        T.StructField("id_lote", T.LongType()), T.StructField("aceito", T.BooleanType()), T.StructField("maior_id", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ])

    def _result_schema(self) -> T.StructType:
        return T.StructType(
            [f for f in self.raw_schema.fields if f.name in LINE]
            + [self.spec.schema[self.spec.key]]
            + [self.spec.schema[v] for v in self.values]
            + [self.spec.schema[self.spec.audit_column], T.StructField("epoch", T.LongType())]
        )

    def _base_top(self) -> int:
        """Largest key of the target before the stream, computed once and kept."""
        if not path_exists(self.spark, self.base_top):
            top = max_key(self.store.read(self.spec), self.spec.key)
            self.spark.createDataFrame([(top,)], "top long").coalesce(1).write.mode("errorifexists").parquet(self.base_top)
        return int(self.spark.read.parquet(self.base_top).first()[0])

    # --- one micro-batch --------------------------------------------------------------------
    def process(self, rows: DataFrame, epoch: int) -> None:
        """Stage an epoch's rows and settle every batch they belong to.

        Only state of earlier epochs is read, so a replay gives the same result.
        """
        shared_dir(self.spark)
        base_top = self._base_top()
        mark = F.lit(epoch).cast("long").alias("epoch")
        _overwrite_partitions(rows.select("*", mark), self.staging, ["epoch"])
        touched = self._staged().where(F.col("epoch") == epoch).select("id_lote").distinct()
        settled = self._read(self.settled, self._SETTLED).where(F.col("epoch") < epoch)
        since = self.first_epoch(settled, touched, epoch)
        lines = self._staged().where(F.col("epoch").between(since, epoch)).join(touched, "id_lote", "left_semi")
        checked = self.check(lines).checkpoint(eager=True)
        rejected_batches = checked.where(F.size("violacoes") > 0).select("id_lote").distinct()
        accepted = checked.join(rejected_batches, "id_lote", "left_anti")
        rejected = checked.join(rejected_batches, "id_lote", "left_semi")
        _overwrite_partitions(rejected.select(*LINE, "violacoes", mark), self.quarantine, ["epoch"])

        earlier = self._read(self.appended, self._result_schema()).where(F.col("epoch").between(since, epoch - 1))
        # A line keeps its first key and stamp when its batch is written again.
        given = earlier.groupBy(*LINE).agg(F.min(self.spec.key).alias(self.spec.key), F.min(self.spec.audit_column).alias(self.spec.audit_column))
        known = accepted.join(given, LINE)
        top = max(base_top, settled.agg(F.max("maior_id")).first()[0] or 0)
        keyed = dense_index(accepted.join(given, LINE, "left_anti"), LINE, self.spec.key, top + 1)
        stamp = F.lit(self.stamp().isoformat(sep=" ", timespec="milliseconds")).cast("timestamp_ntz")
        columns = [*LINE, self.spec.key, *self.values, self.spec.audit_column]
        rows_out = keyed.withColumn(self.spec.audit_column, stamp).select(*columns).unionByName(known.select(*columns)).checkpoint(eager=True)
        ceiling = max(top, rows_out.agg(F.max(self.spec.key)).first()[0] or 0)
        _overwrite_partitions(rows_out.select("*", mark), self.appended, ["epoch"])
        self.store.write_runs(rows_out.withColumn(RUN_COLUMN, F.concat(F.lit("stream-"), "id_lote")), self.spec)
        withdrawn = rejected_batches.join(self._latest(settled).where("aceito"), "id_lote", "left_semi")
        for row in withdrawn.toLocalIterator():  # rare: batches accepted before a violating line arrived
            self.store.empty_run(self.spec, f"stream-{row.id_lote}")
        # Recorded last: a replayed epoch recomputes and rewrites the same partitions.
        ledger = touched.join(rejected_batches.withColumn("_bad", F.lit(True)), "id_lote", "left").select(
            "id_lote", F.col("_bad").isNull().alias("aceito"), F.lit(int(ceiling)).cast("long").alias("maior_id"), mark)
        _overwrite_partitions(ledger, self.settled, ["epoch"])

    @staticmethod
    def first_epoch(settled: DataFrame, touched: DataFrame, epoch: int) -> int:
        """The epoch in which the first line of any ``touched`` batch came, at most ``epoch``.

        Both tables of lines are partitioned by epoch, so an epoch reads back only as far as its
        own batches reach, however long the stream has been running.
        """
        first = settled.join(touched, "id_lote", "left_semi").agg(F.min("epoch")).first()[0]
        return epoch if first is None else min(first, epoch)

    @staticmethod
    def _latest(settled: DataFrame) -> DataFrame:
        """The last settlement of every batch."""
        return settled.groupBy("id_lote").agg(F.max("epoch").alias("epoch"), F.max_by("aceito", "epoch").alias("aceito"))

    # --- running the stream -----------------------------------------------------------------
    def _writer(self, source_path: str, max_files_per_trigger: int | None):
        stream = arriving_files(self.spark, self.raw_schema, source_path, max_files_per_trigger)
        return stream.writeStream.foreachBatch(lambda df, epoch: self.process(df, epoch)).option(
            "checkpointLocation", self.checkpoint
        )

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file available now; later files may still add to any batch."""
        self._writer(source_path, max_files_per_trigger).trigger(availableNow=True).start().awaitTermination()

    def start(self, source_path: str, every: str = "1 minute", max_files_per_trigger: int = 10):
        """Keep ingesting as files land; returns the running query."""
        return self._writer(source_path, max_files_per_trigger).trigger(processingTime=every).start()

    def _current(self, path: str, schema: T.StructType) -> DataFrame:
        latest = self._latest(self._read(self.settled, self._SETTLED)).select("id_lote", "epoch")
        return self._read(path, schema).join(latest, ["id_lote", "epoch"], "left_semi").drop("epoch")

    def result(self) -> DataFrame:
        """The lines of all batches accepted as of now, with their keys."""
        return self._current(self.appended, self._result_schema())

    def quarantined(self) -> DataFrame:
        """The lines of all batches rejected as of now, with the rules they break."""
        fields = [f for f in self.raw_schema.fields if f.name in LINE]
        return self._current(self.quarantine, T.StructType([
            *fields, T.StructField("violacoes", T.ArrayType(T.StringType())), T.StructField("epoch", T.LongType())]))
