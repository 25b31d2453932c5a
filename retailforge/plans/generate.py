"""Generators of related retail tables.

Rows come from ``spark.range``, so every executor builds its own slice and no
row passes through the Spark driver. Every value is a draw keyed by (seed, column,
row key): the same seed gives the same rows whatever the partitioning, and a
retried task recomputes exactly what it lost. Orders take their parents with
the rank-and-join sampler, uniform over all parent keys, gaps allowed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import draw
from ..functions.fake import (
    city_name, company_name, date_between, email_address, person_name, phone_number, state_code,
    uniform_amount, weighted_choice, years_before,
)
from ..functions.timeutil import stamp_literal
from ..operators.keys import sample_foreign_key
from ..sources.parquet import read_table
from ..spec import CUSTOMERS, ORDERS, STORES

SEED = 42
AS_OF = dt.date(2025, 8, 4)
GEN_NOW = dt.datetime(2025, 8, 4, 0, 0, 0, 123000)


def _keys(spark: SparkSession, key: str, first_id: int, n: int) -> DataFrame:
    return spark.range(first_id, first_id + n).withColumnRenamed("id", key)


def generate_store_rows(spark: SparkSession, n: int, *, seed: int = SEED, first_id: int = 1,
                        now: dt.datetime = GEN_NOW) -> DataFrame:
    k = F.col("id_loja")
    return _keys(spark, "id_loja", first_id, n).select(
        "id_loja",
        company_name(seed, "lojas.nome_loja", k).alias("nome_loja"),
        city_name(seed, "lojas.cidade", k).alias("cidade"),
        state_code(seed, "lojas.estado", k).alias("estado"),
        stamp_literal(now).alias("updated_at"),
    )


def generate_customer_rows(spark: SparkSession, n: int, *, seed: int = SEED, first_id: int = 1,
                           as_of: dt.date = AS_OF, now: dt.datetime = GEN_NOW) -> DataFrame:
    k = F.col("id_cliente")
    return _keys(spark, "id_cliente", first_id, n).select(
        "id_cliente",
        person_name(seed, "clientes.nome", k).alias("nome"),
        email_address(seed, "clientes.email", k).alias("email"),
        phone_number(seed, "clientes.telefone", k).alias("telefone"),
        date_between(seed, "clientes.data_cadastro", k, years_before(as_of, 5), as_of).alias("data_cadastro"),
        stamp_literal(now).alias("updated_at"),
    )


def draw_parents(lines: DataFrame, line_key, customer_keys: DataFrame, store_keys: DataFrame, *, seed: int,
                 tag: str) -> DataFrame:
    """Attach ``id_cliente`` and ``id_loja`` drawn uniformly from all parent keys."""
    with_customer = sample_foreign_key(lines, customer_keys, "id_cliente", draw(seed, f"{tag}.id_cliente", line_key))
    return sample_foreign_key(with_customer, store_keys, "id_loja", draw(seed, f"{tag}.id_loja", line_key))


def generate_order_rows(spark: SparkSession, n: int, customer_keys: DataFrame, store_keys: DataFrame, *,
                        seed: int = SEED, first_id: int = 1, as_of: dt.date = AS_OF,
                        now: dt.datetime = GEN_NOW) -> DataFrame:
    k = F.col("id_pedido")
    base = _keys(spark, "id_pedido", first_id, n)
    with_parents = draw_parents(base, k, customer_keys, store_keys, seed=seed, tag="pedidos")
    return with_parents.select(
        "id_pedido", "id_cliente", "id_loja",
        date_between(seed, "pedidos.data_pedido", k, years_before(as_of, 4), as_of).alias("data_pedido"),
        uniform_amount(seed, "pedidos.valor_total", k).alias("valor_total"),
        weighted_choice(seed, "pedidos.status", k).alias("status"),
        stamp_literal(now).alias("updated_at"),
    )


def _row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    return read_table(spark, data_dir, name).count()


def generate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many invented stores as lojas holds."""
    return generate_store_rows(spark, _row_count(spark, data_dir, "lojas")).select(*STORES.columns)


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many invented customers as clientes holds."""
    return generate_customer_rows(spark, _row_count(spark, data_dir, "clientes")).select(*CUSTOMERS.columns)


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many invented orders as pedidos holds, drawing parents from clientes and lojas."""
    n = _row_count(spark, data_dir, "pedidos")
    customers = read_table(spark, data_dir, "clientes").select("id_cliente")
    stores = read_table(spark, data_dir, "lojas").select("id_loja")
    return generate_order_rows(spark, n, customers, stores).select(*ORDERS.columns)


def draw_order_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct incoming order line with a customer and a store drawn from all parents."""
    lines = read_table(spark, data_dir, "pedidos_novos").select("id_lote", "linha").distinct()
    line_key = F.concat_ws(":", F.col("id_lote").cast("string"), F.col("linha").cast("string"))
    customers = read_table(spark, data_dir, "clientes").select("id_cliente")
    stores = read_table(spark, data_dir, "lojas").select("id_loja")
    return draw_parents(lines, line_key, customers, stores, seed=SEED, tag="pedidos_novos").select(
        "id_lote", "linha", "id_cliente", "id_loja"
    )
