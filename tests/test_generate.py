import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailforge.functions.vocab import STATE_CODES
from retailforge.plans import generate as G


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_order_draws(spark):
    # Pinned values of the draw for three orders over 10 customers and 2 stores.
    from retailforge.functions.draws import draw
    raw = spark.range(1, 4).select(draw(42, "pedidos.status", F.col("id")).alias("d")).collect()
    assert [r.d for r in raw] == [766046124946644665, 38303871791843226, 695613023953016495]


def test_stores_are_valid_and_stable(spark):
    a = G.generate_store_rows(spark, 20000)
    b = G.generate_store_rows(spark, 20000).repartition(7)
    assert _rows(a) == _rows(b)
    s = a.agg(
        F.min("id_loja"), F.max("id_loja"), F.count("*"),
        F.max(F.length("nome_loja")), F.min(F.length("nome_loja")), F.max(F.length("cidade")),
        F.count(F.when(F.col("nome_loja").isNull() | F.col("cidade").isNull() | F.col("estado").isNull(), 1)),
    ).first()
    assert tuple(s) == (1, 20000, 20000, s[3], s[4], s[5], 0) and s[3] <= 80 and s[4] >= 1 and s[5] <= 60
    shares = {r.estado: r["count"] / 20000 for r in a.groupBy("estado").count().collect()}
    assert set(shares) == set(STATE_CODES)
    assert all(abs(v - 1 / 27) <= 0.005 for v in shares.values())
    assert {str(r.updated_at) for r in a.select("updated_at").distinct().collect()} == {"2025-08-04 00:00:00.123000"}


def test_customers_are_valid(spark):
    n = 100000
    c = G.generate_customer_rows(spark, n, first_id=5)
    s = c.agg(
        F.min("id_cliente"), F.max("id_cliente"), F.max(F.length("nome")), F.max(F.length("email")),
        F.max(F.length("telefone")), F.min("data_cadastro"), F.max("data_cadastro"),
        F.count(F.when(~F.col("email").rlike("^[^@]+@[^@]+$"), 1)),
        F.count(F.when(~F.col("telefone").rlike(r"^[0-9 +()\-]+$"), 1)),
    ).first()
    assert s[0] == 5 and s[1] == n + 4
    assert s[2] <= 100 and s[3] <= 100 and s[4] <= 30
    assert s[5] >= dt.date(2020, 8, 4) and s[6] <= dt.date(2025, 8, 4)
    assert s[7] == 0 and s[8] == 0
    years = {r[0]: r[1] for r in c.groupBy(F.year("data_cadastro")).count().collect()}
    start, end = dt.date(2020, 8, 4), dt.date(2025, 8, 4)
    for y, cnt in years.items():
        lo, hi = max(start, dt.date(y, 1, 1)), min(end, dt.date(y, 12, 31))
        assert abs(cnt / n - ((hi - lo).days + 1) / 1827) <= 0.01


def test_orders_distributions_and_parents(spark):
    n = 100000
    # Parent keys with gaps: only these may be drawn.
    customers = spark.createDataFrame([(k,) for k in range(3, 3000, 7)], "id_cliente long")
    stores = spark.createDataFrame([(3,), (10,), (42,)], "id_loja long")
    o = G.generate_order_rows(spark, n, customers, stores)
    assert o.count() == n
    assert {r.id_loja for r in o.select("id_loja").distinct().collect()} == {3, 10, 42}
    assert o.join(customers, "id_cliente", "left_anti").count() == 0
    shares = {r.status: r["count"] / n for r in o.groupBy("status").count().collect()}
    assert abs(shares["pago"] - 0.8) <= 0.01 and abs(shares["cancelado"] - 0.1) <= 0.01
    keys = sorted(range(3, 3000, 7))
    median = keys[len(keys) // 2]
    below = o.where(F.col("id_cliente") < median).count() / n
    assert abs(below - 0.5) <= 0.01
    s = o.agg(F.min("valor_total"), F.max("valor_total"), F.avg("valor_total"), F.min("data_pedido"), F.max("data_pedido")).first()
    assert float(s[0]) >= 50 and float(s[1]) <= 1500 and abs(float(s[2]) - 775) <= 5
    assert s[3] >= dt.date(2021, 8, 4) and s[4] <= dt.date(2025, 8, 4)


def test_orders_same_whatever_partitioning(spark):
    customers = spark.range(1, 11).withColumnRenamed("id", "id_cliente")
    stores = spark.range(1, 3).withColumnRenamed("id", "id_loja")
    a = G.generate_order_rows(spark, 500, customers, stores)
    b = G.generate_order_rows(spark, 500, customers.repartition(5), stores.repartition(3))
    assert _rows(a) == _rows(b)
    first = {r.id_pedido: (r.id_cliente, r.id_loja, str(r.data_pedido), str(r.valor_total), r.status)
             for r in a.where("id_pedido <= 3").collect()}
    assert first[1][4] == "pago" and first[2][4] == "pago" and first[3][4] == "pago"


def test_empty_parent_is_an_error(spark):
    customers = spark.createDataFrame([], "id_cliente long")
    stores = spark.range(1, 3).withColumnRenamed("id", "id_loja")
    with pytest.raises(ValueError):
        G.generate_order_rows(spark, 5, customers, stores)


def test_registered_generators_match_table_sizes(spark, sf001):
    assert G.generate_stores(spark, sf001).count() == spark.read.parquet(f"{sf001}/lojas.parquet").count()
    lines = G.draw_order_parents(spark, sf001)
    distinct = spark.read.parquet(f"{sf001}/pedidos_novos.parquet").select("id_lote", "linha").distinct().count()
    assert lines.count() == distinct
    assert lines.join(spark.read.parquet(f"{sf001}/clientes.parquet"), "id_cliente", "left_anti").count() == 0


def test_registered_customer_and_order_generators(spark, sf0001):
    clientes = spark.read.parquet(f"{sf0001}/clientes.parquet")
    pedidos = spark.read.parquet(f"{sf0001}/pedidos.parquet")
    lojas = spark.read.parquet(f"{sf0001}/lojas.parquet")
    customers = G.generate_customers(spark, sf0001)
    assert customers.count() == clientes.count()
    assert customers.columns == clientes.columns
    orders = G.generate_orders(spark, sf0001)
    assert orders.count() == pedidos.count()
    assert orders.columns == pedidos.columns
    assert orders.join(clientes, "id_cliente", "left_anti").count() == 0
    assert orders.join(lojas, "id_loja", "left_anti").count() == 0
    keys = [r.id_pedido for r in orders.select("id_pedido").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
