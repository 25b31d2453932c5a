"""Approximate summaries with stated error bounds, all mergeable across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import status_key
from ..sources.parquet import read_table

# Items that the frequent-values sketch tracks: its counts are off by less than 0.0005 of all orders.
HEAVY_TRACKED = 16384
HEAVY_MOST = 110  # no more stores can hold 0.95% of the orders
HEAVY_SHARE = 0.01
HEAVY_REPORT_SHARE = 0.0095
# The distinct-count sketches have 2**14 registers at most: a relative standard deviation of 0.8%.
DISTINCT_LOG_REGISTERS = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def heavy_stores(pedidos: DataFrame, tracked: int = HEAVY_TRACKED, report_share: float = HEAVY_REPORT_SHARE) -> DataFrame:
    """Stores with at least 1% of orders, none below 0.9%, with estimated counts.

    Reporting estimates of at least 0.95% of all orders with a store keeps both
    promises, as estimates are off by less than 0.05%.
    """
    known = pedidos.where(F.col("id_loja").isNotNull())
    sketch = known.agg(F.expr(f"approx_top_k(id_loja, {HEAVY_MOST}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return sketch.select("n", F.inline("top")).where(F.col("count") >= F.lit(report_share) * F.col("n")).select(
        F.col("item").alias("id_loja"), F.col("count").cast("double").alias("pedidos_aprox"))


def approx_heavy_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores taking at least 1% of the orders, with estimated counts, from bounded-memory summaries."""
    return heavy_stores(read_table(spark, data_dir, "pedidos"))


def distinct_customers_per_store(pedidos: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    return (
        pedidos.where(F.col("id_loja").isNotNull())
        .groupBy("id_loja")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", log_registers)), F.lit(0)).cast("double").alias("clientes_aprox"),
        )
    )


def approx_distinct_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: exact order count and HyperLogLog estimate of distinct customers."""
    return distinct_customers_per_store(read_table(spark, data_dir, "pedidos"))


def amount_quantiles(pedidos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("valor_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        pedidos.where(F.col("valor_total").isNotNull())
        .groupBy(status_key().alias("status"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status key: amount count and approximate median, 90th and 99th percentiles."""
    return amount_quantiles(read_table(spark, data_dir, "pedidos"))
