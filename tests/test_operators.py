"""Edge cases of the table operators on small hand-built rows."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from retailforge.operators.audit import stamp_default
from retailforge.operators.constraints import check_foreign_key, check_primary_key, conform_schema
from retailforge.operators.keys import assign_identity, sample_foreign_key
from retailforge.functions.draws import draw
from retailforge.sources.tables import TableStore, append_rows, clashing_keys, scan_keys
from retailforge.spec import CUSTOMERS, ORDERS, STORES


def test_identity_on_empty_target(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "x string")
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in assign_identity(rows, "k", ["x"], existing=empty).collect()) == [1, 2, 3]


def test_identity_continues_target(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "x string")
    target = spark.createDataFrame([(1,), (2,), (7,)], "k long")
    assert sorted(r.k for r in assign_identity(rows, "k", ["x"], existing=target).collect()) == [8, 9]


def test_stamp_cut_not_rounded(spark):
    df = spark.createDataFrame([(1,)], "id long")
    got = stamp_default(df, "updated_at", dt.datetime(2025, 8, 4, 0, 0, 0, 123600)).first().updated_at
    assert got == dt.datetime(2025, 8, 4, 0, 0, 0, 123000)


def test_stamp_present_null_kept(spark):
    df = spark.createDataFrame([(1, None)], "id long, updated_at timestamp_ntz")
    assert stamp_default(df, "updated_at", dt.datetime(2025, 8, 4)).first().updated_at is None


def test_conform_widths_and_ranges(spark):
    stores = spark.createDataFrame(
        [(1, "x" * 80, "S"), (2, "x" * 81, "SP"), (3, None, "SPX")], "id_loja long, nome_loja string, estado string"
    ).withColumn("cidade", F.lit("Vila")).withColumn("updated_at", F.lit(dt.datetime(2025, 8, 4)).cast("timestamp_ntz"))
    got = {r.id_loja: (r.estado, list(r.violacoes)) for r in conform_schema(stores, STORES).collect()}
    assert got == {1: ("S ", []), 2: ("SP", ["nome_loja_longo"]), 3: ("SPX", ["estado_longo"])}
    orders = spark.createDataFrame(
        [(1, "99999999.99", "pago"), (2, "99999999.995", "outro"), (3, "12.5", None)],
        "id_pedido long, valor_total string, status string",
    ).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.id_pedido: (r.valor_total, list(r.violacoes)) for r in conform_schema(orders, ORDERS).collect()}
    assert got[1] == (decimal.Decimal("99999999.99"), ["updated_at_nulo"])
    assert got[2] == (None, ["updated_at_nulo", "valor_total_tipo"])
    assert got[3] == (decimal.Decimal("12.50"), ["updated_at_nulo"])


def test_shared_email_and_other_status_pass(spark):
    customers = spark.createDataFrame([(1, "a@example.com"), (2, "a@example.com")], "id_cliente long, email string")
    customers = customers.withColumn("updated_at", F.lit(dt.datetime(2025, 8, 4)).cast("timestamp_ntz"))
    assert all(len(r.violacoes) == 0 for r in conform_schema(customers, CUSTOMERS).collect())


def test_primary_key_report(spark):
    new = spark.createDataFrame([(2,), (3,), (3,), (None,)], "id long")
    target = spark.createDataFrame([(1,), (2,)], "id long")
    got = sorted((r.id is None, r.id) for r in check_primary_key(new, "id", target).collect())
    assert [g[1] for g in got] == [2, 3, None]


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (None,), (99,)], "fk long")
    parent = spark.createDataFrame([(1,)], "pk long")
    assert [r.fk for r in check_foreign_key(child, "fk", parent, "pk").collect()] == [99]


def test_sample_only_existing_parents(spark):
    child = spark.range(1, 501).withColumnRenamed("id", "c")
    parent = spark.createDataFrame([(3,), (10,), (42,)], "p long")
    out = sample_foreign_key(child, parent, "p", draw(1, "t", F.col("c")))
    assert out.count() == 500 and {r.p for r in out.select("p").distinct().collect()} == {3, 10, 42}


def test_sample_without_parents_is_an_error(spark):
    child = spark.range(1, 5)
    with pytest.raises(ValueError):
        sample_foreign_key(child, spark.createDataFrame([], "p long"), "p", draw(1, "t", F.col("id")))


def test_append_rejects_batch_with_orphan(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001)
    before = store.read(ORDERS).count()
    rows = [(1, 1, dt.date(2024, 1, 1), decimal.Decimal("10.00"), "pago") for _ in range(19)]
    rows.append((10**12, 1, dt.date(2024, 1, 1), decimal.Decimal("10.00"), "pago"))
    batch = spark.createDataFrame(rows, "id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string")
    with pytest.raises(ValueError):
        append_rows(store, batch, ORDERS, "lote-1", now=dt.datetime(2025, 8, 5), order_by=["id_cliente"])
    assert store.read(ORDERS).count() == before


def test_append_valid_batch(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001)
    before = store.read(ORDERS).count()
    top = store.read(ORDERS).agg(F.max("id_pedido")).first()[0]
    rows = [(1, 1, dt.date(2024, 1, i + 1), decimal.Decimal("10.00"), "pago") for i in range(20)]
    batch = spark.createDataFrame(rows, "id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string")
    assert append_rows(store, batch, ORDERS, "lote-2", now=dt.datetime(2025, 8, 5), order_by=["data_pedido"]) == 20
    assert store.read(ORDERS).count() == before + 20
    keys = sorted(r.id_pedido for r in scan_keys(store, ORDERS).where(F.col("id_pedido") > top).collect())
    assert keys == list(range(top + 1, top + 21))


def test_a_busy_parent_makes_no_large_task(spark):
    """Made-up lines, half of them of one customer: no task holds more than twice the median."""
    from statistics import median

    from pyspark.sql import functions as F

    from retailforge.operators.constraints import with_parent_flag
    lines = spark.range(0, 80000, 1, 16).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 9 == 0, None).otherwise(F.col("id")).alias("id_cliente"))
    parents = spark.range(0, 70000).unionByName(spark.range(10))  # some parents stand there twice
    with_flag = with_parent_flag(lines, "id_cliente", parents, "id", "orfa")
    sizes = [r["count"] for r in with_flag.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2 * median(sizes) and sum(sizes) == 80000
    want = lines.where("id_cliente >= 70000").count()
    assert with_flag.where("orfa").count() == want > 0


def test_key_check_reads_only_keys_within_the_batch(spark, sf0001, capsys):
    stored = TableStore(spark, "unused", base_dir=sf0001).read(ORDERS)
    top = stored.agg(F.max("id_pedido")).first()[0]
    batch = spark.createDataFrame([(top,), (top + 1,), (top + 1,), (top + 2,)], "id_pedido long")
    found = clashing_keys(stored, batch, ORDERS)
    assert sorted((r.id_pedido, r.vezes) for r in found.collect()) == [(top, 2), (top + 1, 2)]
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(id_pedido,{top})" in plan and f"LessThanOrEqual(id_pedido,{top + 2})" in plan
    assert clashing_keys(stored, batch.where("false"), ORDERS).count() == 0
