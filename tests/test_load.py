import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from retailforge.plans import load as L
from retailforge.sources.tables import TableStore
from retailforge.spec import CUSTOMERS, ORDERS, STORES


def _table(store, spec):
    return sorted(tuple(r) for r in store.read(spec).collect())


def _report(df):
    return sorted(tuple(r) for r in df.collect())


def test_three_default_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    for day in range(3):
        p = L.LoadParams(now=dt.datetime(2025, 8, 5 + day, 0, 0, 0, 456000), as_of=dt.date(2025, 8, 4 + day))
        L.daily_load(store, p)
    counts = [store.read(s).count() for s in (STORES, CUSTOMERS, ORDERS)]
    assert counts == [6, 30, 60]
    for s in (STORES, CUSTOMERS, ORDERS):
        keys = sorted(r[0] for r in store.read(s).select(s.key).collect())
        assert keys == list(range(1, len(keys) + 1))
    orders = store.read(ORDERS)
    assert orders.join(store.read(CUSTOMERS), "id_cliente", "left_anti").count() == 0
    assert orders.join(store.read(STORES), "id_loja", "left_anti").count() == 0
    # Orders of run k only point at parents of runs 1..k.
    assert orders.where((F.ceil(F.col("id_pedido") / 20) < F.ceil(F.col("id_cliente") / 10))).count() == 0
    assert orders.where((F.ceil(F.col("id_pedido") / 20) < F.ceil(F.col("id_loja") / 2))).count() == 0


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_restart_equals_uninterrupted_run(spark, tmp_path, sf0001, stop_after):
    params = L.LoadParams(sizes=(3, 11, 25))
    whole = TableStore(spark, str(tmp_path / "whole"), base_dir=sf0001)
    want_report = _report(L.daily_load(whole, params))
    want = [_table(whole, s) for s in (STORES, CUSTOMERS, ORDERS)]

    broken = TableStore(spark, str(tmp_path / "broken"), base_dir=sf0001)
    L.ensure_schema(broken)
    reservation = L.reserve_keys(broken, params)
    steps = [L.load_stores, L.load_customers, L.load_orders]
    for step in steps[:stop_after]:
        step(broken, params, reservation)
    got_report = _report(L.daily_load(broken, params))
    assert got_report == want_report
    assert [_table(broken, s) for s in (STORES, CUSTOMERS, ORDERS)] == want
    # Restarting a finished run changes nothing.
    assert _report(L.daily_load(broken, params)) == want_report
    assert [_table(broken, s) for s in (STORES, CUSTOMERS, ORDERS)] == want


def test_report_continues_existing_keys(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001)
    report = {r.tabela: r for r in L.daily_load(store, L.LoadParams()).collect()}
    top = spark.read.parquet(f"{sf0001}/pedidos.parquet").agg(F.max("id_pedido")).first()[0]
    assert report["pedidos"].menor_id == top + 1 and report["pedidos"].maior_id == top + 20
    new = store.read(ORDERS).where(F.col("id_pedido") > top)
    assert new.where(F.col("updated_at") != F.lit("2025-08-05 00:00:00.456").cast("timestamp_ntz")).count() == 0


def test_concurrent_runs_keep_keys_unique(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001)
    base = L.LoadParams(sizes=(2, 10, 20))
    runs = [replace(base, seed=s) for s in (1, 2, 3)]
    report = L.concurrent_loads(store, runs)
    assert report.count() == 9
    for s in (STORES, CUSTOMERS, ORDERS):
        df = store.read(s)
        assert df.count() == df.select(s.key).distinct().count()
    orders = store.read(ORDERS)
    assert orders.where("id_pedido > 3600").join(store.read(CUSTOMERS), "id_cliente", "left_anti").count() == 0


def test_registered_load_matches_report_sql(spark, sf001):
    from .oracle import assert_same, duck
    assert_same(L.daily_retail_load(spark, sf001), duck(sf001), L.DAILY_RETAIL_LOAD_SQL)


def test_legacy_base_table_gets_stamped(spark, tmp_path, sf0001):
    # A made-up legacy snapshot: stores without updated_at, customers and orders as given.
    base = tmp_path / "base"
    base.mkdir()
    legacy = spark.createDataFrame([(1, "Loja A", "Vila", "SP"), (2, "Loja B", None, "rj")],
                                   "id_loja long, nome_loja string, cidade string, estado string")
    legacy.coalesce(1).write.parquet(str(base / "lojas.parquet"))
    for name in ("clientes", "pedidos"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "pedidos":
            rows = rows.where("id_loja IS NULL OR id_loja <= 2")
        rows.coalesce(1).write.parquet(str(base / f"{name}.parquet"))
    store = TableStore(spark, str(tmp_path / "db"), base_dir=str(base))
    params = L.LoadParams(now=dt.datetime(2025, 8, 5, 0, 0, 0, 456789))
    report = {r.tabela: r for r in L.daily_load(store, params).collect()}
    lojas = store.read(STORES)
    assert lojas.count() == 4 and report["lojas"].menor_id == 3
    stamps = {r.updated_at for r in lojas.collect()}
    assert stamps == {dt.datetime(2025, 8, 5, 0, 0, 0, 456000)}


def test_restart_replaces_an_incomplete_write(spark, sf0001, tmp_path):
    from retailforge.plans.generate import generate_store_rows
    p = L.LoadParams()
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001)
    L.ensure_schema(store, p.now)
    first, n = L.reserve_keys(store, p)["lojas"]
    store.write_run(generate_store_rows(spark, n - 1, seed=p.seed, first_id=first, now=p.now), STORES, p.run_id)
    L.daily_load(store, p)
    assert sorted(r.id_loja for r in store.read_runs(STORES).collect()) == list(range(first, first + n))


def test_first_stamp_lasts(spark, tmp_path):
    import datetime as dt
    from retailforge.sources.tables import lasting_stamp
    first = dt.datetime(2025, 8, 4, 0, 0, 0, 123456)
    path = str(tmp_path / "stamp")
    assert lasting_stamp(spark, path, first) == dt.datetime(2025, 8, 4, 0, 0, 0, 123000)
    assert lasting_stamp(spark.newSession(), path, first + dt.timedelta(days=1)) == dt.datetime(2025, 8, 4, 0, 0, 0, 123000)
