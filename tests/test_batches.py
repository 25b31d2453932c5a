import decimal

import pytest

from retailforge.plans import batches as B

from .oracle import assert_same, duck

CASES = [
    (B.order_batch_report, B.ORDER_BATCH_REPORT_SQL),
    (B.quarantine_order_lines, B.QUARANTINE_ORDER_LINES_SQL),
    (B.check_order_foreign_keys, B.CHECK_ORDER_FOREIGN_KEYS_SQL),
    (B.conform_order_batch, B.CONFORM_ORDER_BATCH_SQL),
    (B.repeated_batch_lines, B.REPEATED_BATCH_LINES_SQL),
    (B.assign_order_keys, B.ASSIGN_ORDER_KEYS_SQL),
    (B.append_order_batches, B.APPEND_ORDER_BATCHES_SQL),
    (B.customer_batch_report, B.CUSTOMER_BATCH_REPORT_SQL),
    (B.quarantine_customer_lines, B.QUARANTINE_CUSTOMER_LINES_SQL),
    (B.conform_customer_batch, B.CONFORM_CUSTOMER_BATCH_SQL),
    (B.append_customer_batches, B.APPEND_CUSTOMER_BATCHES_SQL),
    (B.stamp_incoming_customers, B.STAMP_DEFAULT_SQL),
    (B.incoming_customers_already_known, B.INCOMING_CUSTOMERS_ALREADY_KNOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _half_up(x: float) -> decimal.Decimal:
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_append_leaves_old_rows_plus_appended(spark, sf001, tmp_path):
    from retailforge.plans.batches import LOAD_NOW, _order_lines, append_batches
    from retailforge.sources.tables import TableStore
    from retailforge.spec import ORDERS
    from pyspark.sql import functions as F
    store = TableStore(spark, str(tmp_path / "db"), base_dir=sf001)
    lines = _order_lines(spark, sf001).withColumn("valor_total", F.col("_valor")).drop("_valor")
    values = ["id_cliente", "id_loja", "data_pedido", "valor_total", "status"]
    rows = append_batches(lines, ORDERS, store, "lotes", str(tmp_path / "q"), LOAD_NOW, values)
    before = spark.read.parquet(f"{sf001}/pedidos.parquet").count()
    assert store.read(ORDERS).count() == before + rows.count()
    # The same run again replaces its own rows: nothing is added twice.
    append_batches(lines, ORDERS, store, "lotes", str(tmp_path / "q2"), LOAD_NOW, values)
    assert store.read(ORDERS).count() == before + rows.count()


def test_rerun_adds_no_line_to_quarantine_again(spark, sf0001, tmp_path):
    from retailforge.plans.batches import CUSTOMER_LINE_VALUES, LOAD_NOW, append_batches
    from retailforge.sources.tables import TableStore
    from retailforge.spec import CUSTOMERS
    from pyspark.sql import functions as F
    store, path = TableStore(spark, str(tmp_path / "db"), base_dir=sf0001), str(tmp_path / "quarantine")
    rows = [(1, 1, "Ana"), (1, 2, "B" * 101), (2, 1, "Caio")]  # made up
    lines = spark.createDataFrame(rows, "id_lote long, linha int, nome string").select(
        "*", *[F.lit(None).cast(CUSTOMERS.schema[c].dataType).alias(c) for c in CUSTOMER_LINE_VALUES if c != "nome"],
        F.when(F.length("nome") > 100, F.array(F.lit("nome_longo"))).otherwise(F.array().cast("array<string>")).alias("violacoes"))
    for _ in range(2):
        assert append_batches(lines, CUSTOMERS, store, "lotes", path, LOAD_NOW, CUSTOMER_LINE_VALUES).count() == 1
        assert sorted((r.id_lote, r.linha) for r in spark.read.parquet(path).collect()) == [(1, 1), (1, 2)]
