"""Jobs over the order change feed written by outside clients.

The feed may hold redeliveries (identical rows with the same change id), late
arrivals and changes for orders that do not exist. Every job first reduces the
feed to one row per change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import split_by_width, update_with_touch
from ..operators.changes import distinct_changes, latest_changes, overtaken_changes, sequence_changes
from ..session import new_work_path
from ..sources.parquet import read_table
from ..spec import LONG_RULE, ORDERS

APPLY_NOW = dt.datetime(2025, 8, 5, 0, 0, 0, 456000)
STATUS_WIDTH = {"status": ORDERS.widths["status"]}


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alteracoes_pedidos")


# --- last change per order ------------------------------------------------------------------

def latest_change_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in the feed: its last change and how many distinct changes it had."""
    return latest_changes(distinct_changes(_feed(spark, data_dir).drop("recebido_em"))).select(
        "id_pedido", "id_alteracao", "status", "valor_total", "alterado_em", F.col("alteracoes").cast("bigint")
    )


LATEST_CHANGE_PER_ORDER_SQL = """
WITH d AS (SELECT DISTINCT id_alteracao, id_pedido, status, valor_total, alterado_em FROM alteracoes_pedidos),
r AS (SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY alterado_em DESC, id_alteracao DESC) AS rn,
             count(*) OVER (PARTITION BY id_pedido) AS alteracoes FROM d)
SELECT id_pedido, id_alteracao, status, valor_total, alterado_em, alteracoes FROM r WHERE rn = 1
"""


# --- redeliveries -------------------------------------------------------------------------

def repeated_deliveries(feed: DataFrame) -> DataFrame:
    return (
        feed.groupBy("id_alteracao")
        .agg(F.min("id_pedido").alias("id_pedido"), F.count(F.lit(1)).alias("entregas"))
        .where(F.col("entregas") > 1)
    )


def repeated_change_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered more than once, with the number of deliveries."""
    return repeated_deliveries(_feed(spark, data_dir))


REPEATED_CHANGE_DELIVERIES_SQL = """
SELECT id_alteracao, min(id_pedido) AS id_pedido, count(*) AS entregas FROM alteracoes_pedidos
GROUP BY id_alteracao HAVING count(*) > 1
"""


# --- late arrivals ------------------------------------------------------------------------

def late_arrivals(feed: DataFrame, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", F.col("alterado_em"), F.col("recebido_em"))
    limit_us = int(limit.total_seconds() * 1_000_000)
    return (
        distinct_changes(feed.select("id_alteracao", "id_pedido", "alterado_em", "recebido_em"))
        .where(delay_us > F.lit(limit_us))
        .select("id_alteracao", "id_pedido", "alterado_em", "recebido_em", F.floor(delay_us / 1000).cast("bigint").alias("atraso_ms"))
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than an hour after they were made, with the delay in milliseconds."""
    return late_arrivals(_feed(spark, data_dir))


LATE_CHANGES_SQL = """
SELECT DISTINCT id_alteracao, id_pedido, alterado_em, recebido_em,
       CAST(floor((epoch_us(recebido_em) - epoch_us(alterado_em)) / 1000) AS BIGINT) AS atraso_ms
FROM alteracoes_pedidos WHERE epoch_us(recebido_em) - epoch_us(alterado_em) > 3600000000
"""


# --- changes for missing orders -------------------------------------------------------------

def changes_without_order(feed: DataFrame, pedidos: DataFrame) -> DataFrame:
    orders = pedidos.select("id_pedido")
    changes = distinct_changes(feed.select("id_alteracao", "id_pedido", "alterado_em"))
    return changes.join(orders, "id_pedido", "left_anti").select("id_alteracao", "id_pedido", "alterado_em")


def changes_for_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes naming an order the orders table does not hold."""
    return changes_without_order(_feed(spark, data_dir), read_table(spark, data_dir, "pedidos"))


CHANGES_FOR_MISSING_ORDERS_SQL = """
SELECT DISTINCT a.id_alteracao, a.id_pedido, a.alterado_em FROM alteracoes_pedidos a
WHERE NOT EXISTS (SELECT 1 FROM pedidos p WHERE p.id_pedido = a.id_pedido)
"""


# --- version history ----------------------------------------------------------------------

def version_history(pedidos: DataFrame, feed: DataFrame) -> DataFrame:
    """Version 0 is the stored row; version k is the k-th change, valid until the next."""
    changes = distinct_changes(feed.drop("recebido_em")).join(pedidos.select("id_pedido"), "id_pedido", "left_semi")
    seq = sequence_changes(changes)
    versions = seq.select(
        "id_pedido", "versao", "id_alteracao", "status", "valor_total",
        F.col("alterado_em").alias("valido_de"), F.col("next_at").alias("valido_ate"),
    )
    firsts = seq.where(F.col("versao") == 1).select("id_pedido", F.col("alterado_em").alias("valido_ate"))
    stored = pedidos.select("id_pedido", "status", "valor_total").join(firsts, "id_pedido").select(
        "id_pedido", F.lit(0).alias("versao"), F.lit(None).cast("bigint").alias("id_alteracao"), "status", "valor_total",
        F.lit(None).cast("timestamp_ntz").alias("valido_de"), "valido_ate",
    )
    return stored.unionByName(versions)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every changed order: the stored row, then one version per change."""
    return version_history(read_table(spark, data_dir, "pedidos"), _feed(spark, data_dir))


_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT a.id_alteracao, a.id_pedido, a.status, a.valor_total, a.alterado_em
           FROM alteracoes_pedidos a WHERE a.id_pedido IN (SELECT id_pedido FROM pedidos)),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY id_pedido ORDER BY alterado_em, id_alteracao) AS INTEGER) AS versao,
             lead(alterado_em) OVER (PARTITION BY id_pedido ORDER BY alterado_em, id_alteracao) AS valido_ate FROM d),
h AS (
  SELECT p.id_pedido, 0 AS versao, CAST(NULL AS BIGINT) AS id_alteracao, p.status, p.valor_total,
         CAST(NULL AS TIMESTAMP) AS valido_de, s.alterado_em AS valido_ate
  FROM pedidos p JOIN s ON s.id_pedido = p.id_pedido AND s.versao = 1
  UNION ALL
  SELECT id_pedido, versao, id_alteracao, status, valor_total, alterado_em, valido_ate FROM s
)
"""

ORDER_STATUS_HISTORY_SQL = _HISTORY_SQL + "SELECT id_pedido, CAST(versao AS INTEGER) AS versao, id_alteracao, status, valor_total, valido_de, valido_ate FROM h"


def transitions(pedidos: DataFrame, feed: DataFrame) -> DataFrame:
    """Count (status before, status after) over consecutive versions of each order."""
    changes = distinct_changes(feed.drop("recebido_em")).join(pedidos.select("id_pedido"), "id_pedido", "left_semi")
    seq = sequence_changes(changes, carry=("status",))
    firsts = seq.where(F.col("versao") == 1).select("id_pedido", F.col("status").alias("para"))
    from_stored = pedidos.select("id_pedido", F.col("status").alias("de")).join(firsts, "id_pedido").select("de", "para")
    between = seq.where("has_next").select(F.col("status").alias("de"), F.col("next_status").alias("para"))
    return from_stored.union(between).groupBy("de", "para").agg(F.count(F.lit(1)).alias("vezes"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (status before, status after) over consecutive versions of changed orders."""
    return transitions(read_table(spark, data_dir, "pedidos"), _feed(spark, data_dir))


STATUS_TRANSITIONS_SQL = _HISTORY_SQL + """
SELECT a.status AS de, b.status AS para, count(*) AS vezes
FROM h a JOIN h b ON a.id_pedido = b.id_pedido AND b.versao = a.versao + 1
GROUP BY 1, 2
"""


# --- out-of-order arrivals -------------------------------------------------------------------

def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after a later-made change of the same order, with the first one that overtook them."""
    feed = _feed(spark, data_dir).select("id_alteracao", "id_pedido", "alterado_em")
    return overtaken_changes(distinct_changes(feed)).select(
        "id_alteracao", "id_pedido", "alterado_em", "ultrapassada_por"
    )


OUT_OF_ORDER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT id_alteracao, id_pedido, alterado_em FROM alteracoes_pedidos)
SELECT c.id_alteracao, c.id_pedido, c.alterado_em, min(e.id_alteracao) AS ultrapassada_por
FROM d c JOIN d e ON e.id_pedido = c.id_pedido AND e.id_alteracao < c.id_alteracao AND e.alterado_em > c.alterado_em
GROUP BY 1, 2, 3
"""


# --- applying the feed --------------------------------------------------------------------

def apply_changes(pedidos: DataFrame, feed: DataFrame, now: str | dt.datetime = APPLY_NOW) -> DataFrame:
    """pedidos with each changed order set to its last accepted change and restamped.

    A change with too wide a status is refused alone, its amount included, as a database
    refuses one UPDATE and goes on: the order's other changes apply.
    """
    last = latest_changes(distinct_changes(split_by_width(feed.drop("recebido_em"), STATUS_WIDTH)[0])).select("id_pedido", "status", "valor_total")
    return update_with_touch(pedidos, last, "id_pedido", ["status", "valor_total"], now=now, unique_changes=True)


def write_applied(pedidos: DataFrame, feed: DataFrame, work_root: str, now: str | dt.datetime = APPLY_NOW) -> DataFrame:
    """Write the updated table and the refused changes, each once, to new folders under ``work_root``; returns the table."""
    root = work_root.rstrip("/")
    refused = distinct_changes(split_by_width(feed.drop("recebido_em"), STATUS_WIDTH)[1])
    refused.withColumn("violacoes", F.array(F.lit(LONG_RULE["status"]))).write.parquet(f"{root}/quarentena")
    apply_changes(pedidos, feed, now).write.parquet(f"{root}/pedidos")
    return pedidos.sparkSession.read.parquet(f"{root}/pedidos")


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and write the updated table to a new location, then read it back."""
    return write_applied(read_table(spark, data_dir, "pedidos"), _feed(spark, data_dir), new_work_path(spark, "apply_order_changes"))


APPLY_ORDER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT id_alteracao, id_pedido, status, valor_total, alterado_em FROM alteracoes_pedidos
           WHERE coalesce(length(rtrim(status, ' ')), 0) <= 20),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY alterado_em DESC, id_alteracao DESC) AS rn FROM d) WHERE rn = 1)
SELECT p.id_pedido, p.id_cliente, p.id_loja, p.data_pedido,
       CASE WHEN l.id_pedido IS NULL THEN p.valor_total ELSE l.valor_total END AS valor_total,
       CASE WHEN l.id_pedido IS NULL THEN p.status ELSE l.status END AS status,
       CASE WHEN l.id_pedido IS NULL THEN p.updated_at ELSE TIMESTAMP '2025-08-05 00:00:00.456' END AS updated_at
FROM pedidos p LEFT JOIN l ON l.id_pedido = p.id_pedido
"""


# --- time spent in each status --------------------------------------------------------------

def dwell_times(pedidos: DataFrame, feed: DataFrame) -> DataFrame:
    """Per status (as written): closed versions, and mean and longest hours until the next change.

    Only versions with a start and an end count: the stored version has no
    start, an order's last version has no end yet.
    """
    history = version_history(pedidos, feed).where(F.col("valido_de").isNotNull() & F.col("valido_ate").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("valido_de"), F.col("valido_ate")) / F.lit(3_600_000_000.0)
    return history.groupBy("status").agg(
        F.count(F.lit(1)).alias("versoes"),
        F.avg(hours).alias("media_horas"),
        F.max(hours).alias("max_horas"),
    )


def status_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: how many changed-order versions ended, and their mean and longest duration in hours."""
    return dwell_times(read_table(spark, data_dir, "pedidos"), _feed(spark, data_dir))


STATUS_DWELL_TIME_SQL = _HISTORY_SQL + """
SELECT status, count(*) AS versoes,
       avg((epoch_us(valido_ate) - epoch_us(valido_de)) / 3600000000.0) AS media_horas,
       max((epoch_us(valido_ate) - epoch_us(valido_de)) / 3600000000.0) AS max_horas
FROM h WHERE valido_de IS NOT NULL AND valido_ate IS NOT NULL GROUP BY status
"""
