"""Invented orders are spread like the stored ones and repeat none of them."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from retailforge.plans.lookalike import generate_lookalike_orders, lookalike_orders

COMPARED = ["id_cliente", "id_loja", "data_pedido", "valor_total"]


def _distance(a, b):
    a, b = Counter(a), Counter(b)
    return sum(abs(a[k] / a.total() - b[k] / b.total()) for k in a | b) / 2


def test_shares_keys_and_references(spark, sf001):
    stored, clientes, lojas = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("pedidos", "clientes", "lojas"))
    got = generate_lookalike_orders(spark, sf001)
    new, stores = got.collect(), {r.id_loja for r in lojas.collect()} | {None}
    old = [r for r in stored.collect() if r.id_loja in stores]
    for cell in (lambda r: (r.id_loja, r.status), lambda r: r.data_pedido and r.data_pedido.replace(day=1), lambda r: r.valor_total is not None and r.valor_total // 100):
        assert _distance(map(cell, new), map(cell, old)) < 0.01
    top = stored.agg(F.max("id_pedido")).first()[0]
    assert sorted(r.id_pedido for r in new) == list(range(top + 1, top + 1 + stored.count()))
    assert {r.id_cliente for r in new} <= {r.id_cliente for r in clientes.collect()} | {None} and {r.id_loja for r in new} <= stores
    assert not {tuple(r[c] for c in COMPARED) for r in new} & {tuple(r[c] for c in COMPARED) for r in stored.collect()}
    again = lookalike_orders(stored.repartition(5), clientes.repartition(3), lojas)
    assert sorted(map(str, again.collect())) == sorted(map(str, new))
    assert lookalike_orders(stored, clientes, lojas, seed=1).join(got, COMPARED, "left_semi").count() < len(new) / 100


def test_draws_again_rather_than_repeat_an_order(spark):
    """Made-up orders without store, date and amount: only the customer can tell an invented one apart."""
    at = dt.datetime(2025, 8, 1)
    stored = spark.createDataFrame([(i, i if i < 3 else None, 7 if i == 5 else None, None, None, None, at) for i in range(6)],
                                   "id_pedido long, id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string, updated_at timestamp_ntz")
    clientes = spark.range(10).withColumnRenamed("id", "id_cliente")
    got = lookalike_orders(stored, clientes, spark.createDataFrame([], "id_loja long")).collect()
    assert len(got) == 6 and {r.id_cliente for r in got} <= set(range(3, 10)) and {r.id_loja for r in got} == {None}
    assert lookalike_orders(stored.limit(0), clientes, clientes).count() == 0
