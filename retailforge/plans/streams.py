"""Stream jobs over the given tables: each arriving file is one piece of the feed.

The source path is a glob naming the table's file(s); a landing folder of
arriving files works the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql import status_key_sql
from ..session import new_work_path
from ..sources.parquet import read_table
from ..sources.tables import TableStore
from ..spec import CUSTOMERS, ORDERS
from ..streaming.batches import BatchIngest
from ..streaming.changes import ChangeStream
from ..streaming.revenue import RevenueStream
from .change_feed import APPLY_ORDER_CHANGES_SQL
from .batches import CUSTOMER_LINE_VALUES, ORDER_LINE_VALUES, customer_width_violations, distinct_lines, order_line_checks


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def order_ingest(spark: SparkSession, store: TableStore, root: str, raw_schema, clientes: DataFrame, lojas: DataFrame) -> BatchIngest:
    def check(lines: DataFrame) -> DataFrame:
        checked = order_line_checks(distinct_lines(lines, ORDER_LINE_VALUES), clientes, lojas)
        return checked.withColumn("valor_total", F.col("_valor")).drop("_valor")

    return BatchIngest(store, ORDERS, root, raw_schema, check, ["id_cliente", "id_loja", "data_pedido", "valor_total", "status"], _utc_now)


def customer_ingest(spark: SparkSession, store: TableStore, root: str, raw_schema) -> BatchIngest:
    def check(lines: DataFrame) -> DataFrame:
        return distinct_lines(lines, CUSTOMER_LINE_VALUES).withColumn("violacoes", customer_width_violations())

    return BatchIngest(store, CUSTOMERS, root, raw_schema, check, CUSTOMER_LINE_VALUES, _utc_now)


def stream_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order batches ingested as a stream; the appended lines with their keys."""
    root = new_work_path(spark, "stream_order_batches")
    store = TableStore(spark, f"{root}/db", base_dir=data_dir)
    raw_schema = read_table(spark, data_dir, "pedidos_novos").schema
    ingest = order_ingest(spark, store, root, raw_schema, read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "lojas"))
    ingest.run(table_glob(data_dir, "pedidos_novos"))
    return ingest.result().select("id_lote", "linha", *ORDERS.columns)


def stream_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming customer batches ingested as a stream; the appended lines with their keys."""
    root = new_work_path(spark, "stream_customer_batches")
    store = TableStore(spark, f"{root}/db", base_dir=data_dir)
    raw_schema = read_table(spark, data_dir, "clientes_novos").schema
    ingest = customer_ingest(spark, store, root, raw_schema)
    ingest.run(table_glob(data_dir, "clientes_novos"))
    return ingest.result().select("id_lote", "linha", *CUSTOMERS.columns)


def apply_order_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed applied as a stream; the orders table afterwards."""
    root = new_work_path(spark, "apply_order_changes_stream")
    stream = ChangeStream(spark, root, read_table(spark, data_dir, "alteracoes_pedidos").schema)
    stream.run(table_glob(data_dir, "alteracoes_pedidos"))
    current = stream.current(read_table(spark, data_dir, "pedidos"))
    current.write.parquet(f"{root}/pedidos")
    return spark.read.parquet(f"{root}/pedidos")


def stream_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed counted as a stream; each store's paid orders and revenue afterwards."""
    pedidos = read_table(spark, data_dir, "pedidos")
    stream = RevenueStream(spark, new_work_path(spark, "stream_store_revenue"), read_table(spark, data_dir, "alteracoes_pedidos").schema, pedidos)
    stream.run(table_glob(data_dir, "alteracoes_pedidos"))
    return stream.totals()


STREAM_STORE_REVENUE_SQL = f"""
WITH p AS ({APPLY_ORDER_CHANGES_SQL})
SELECT id_loja, count(*) FILTER ({status_key_sql()} = 'pago') AS pedidos_pagos,
       CAST(coalesce(sum(valor_total) FILTER ({status_key_sql()} = 'pago'), 0) AS DECIMAL(20,2)) AS receita_paga
FROM p GROUP BY id_loja
"""
