"""The wide orders table, brought up to date month by month, equals one built from nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailforge.plans.order_mart import OrderMart, wide_orders

SINCE = dt.datetime(2025, 8, 1)


def _tables(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pedidos", "lojas", "clientes")]


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_sync_equals_a_full_build_and_settles(spark, sf001, tmp_path):
    mart = OrderMart(spark, str(tmp_path), *_tables(spark, sf001))
    mart.build(until=SINCE)
    assert 0 < mart.read().count() < mart.pedidos.count()
    assert mart.sync()
    assert _rows(mart.read()) == _rows(wide_orders(*_tables(spark, sf001)))
    before = _files(tmp_path)
    assert mart.sync() == [] and _files(tmp_path) == before


def test_only_changed_months_are_written(spark, tmp_path):
    """Made-up orders: one moves out of its month, one loses its date, one changes through its customer."""
    day = lambda m: dt.date(2025, m, 5)
    old, new = dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 2)
    schema = "id_pedido long, id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string, updated_at timestamp_ntz"
    orders = [(1, 1, 1, day(1), None, "pago", old), (2, 1, 1, day(2), None, "pago", old), (3, 2, None, day(3), None, None, old),
              (4, 9, 9, day(4), None, "x", old), (5, 1, 1, day(5), None, "x", old)]
    lojas = spark.createDataFrame([(1, "n", "c", "SP", old)], "id_loja long, nome_loja string, cidade string, estado string, updated_at timestamp_ntz")
    clientes = lambda stamp: spark.createDataFrame([(1, day(1), old), (2, day(1), stamp)], "id_cliente long, data_cadastro date, updated_at timestamp_ntz")
    OrderMart(spark, str(tmp_path), spark.createDataFrame(orders, schema), lojas, clientes(old)).build()
    orders[0] = (1, 1, 1, day(2), None, "pago", new)
    orders[4] = (5, 1, 1, None, None, "x", new)
    changed = spark.createDataFrame(orders, schema)
    mart = OrderMart(spark, str(tmp_path), changed, lojas, clientes(new))
    untouched = _files(f"{tmp_path}/pedidos_amplos/mes=2025-04-01")
    assert set(mart.sync()) == {None, *(dt.date(2025, m, 1) for m in (1, 2, 3, 5))}
    assert _rows(mart.read()) == _rows(wide_orders(changed, lojas, clientes(new)))
    assert _files(f"{tmp_path}/pedidos_amplos/mes=2025-04-01") == untouched
    assert mart.watermark() == new and mart.sync() == []
    assert mart.read().where(F.col("id_pedido") == 4).first().nome_loja is None
