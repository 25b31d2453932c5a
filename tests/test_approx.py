import bisect

import pytest
from pyspark.sql import functions as F

from retailforge.plans import approx as A
from retailforge.functions.text import status_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_stores_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pedidos = spark.read.parquet(f"{data_dir}/pedidos.parquet").where("id_loja IS NOT NULL")
    n = pedidos.count()
    exact = {r.id_loja: r["count"] for r in pedidos.groupBy("id_loja").count().collect()}
    got = {r.id_loja: r.pedidos_aprox for r in A.approx_heavy_stores(spark, data_dir).collect()}
    for store, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert store in got
        if cnt < 0.009 * n:
            assert store not in got
    for store, est in got.items():
        assert abs(est - exact[store]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pedidos = spark.read.parquet(f"{data_dir}/pedidos.parquet")
    exact = {r.id_loja: (r.p, r.c) for r in pedidos.where("id_loja IS NOT NULL").groupBy("id_loja").agg(
        F.count("*").alias("p"), F.countDistinct("id_cliente").alias("c")).collect()}
    got = A.approx_distinct_customers_per_store(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        p, c = exact[r.id_loja]
        assert r.pedidos == p
        assert abs(r.clientes_aprox - c) <= max(0.05 * c, 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pedidos = spark.read.parquet(f"{data_dir}/pedidos.parquet").where("valor_total IS NOT NULL")
    groups = {}
    for r in pedidos.select(status_key().alias("s"), F.col("valor_total").cast("double").alias("v")).collect():
        groups.setdefault(r.s, []).append(r.v)
    for g in groups.values():
        g.sort()
    got = A.approx_amount_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.status]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
