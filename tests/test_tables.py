import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailforge.plans import tables as T
from retailforge.sources.tables import TableStore, declare_table, ensure_table
from retailforge.spec import ORDERS, STORES

from .oracle import assert_same, duck

CASES = [
    (T.ensure_retail_tables, T.ENSURE_RETAIL_TABLES_SQL),
    (T.backfill_updated_at, T.BACKFILL_UPDATED_AT_SQL),
    (T.merge_legacy_customers, T.MERGE_LEGACY_CUSTOMERS_SQL),
    (T.conform_store_table, T.CONFORM_STORE_TABLE_SQL),
    (T.changed_since, T.CHANGED_SINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_backfill_keeps_first_stamp(spark, sf001):
    T.backfill_updated_at(spark, sf001)
    table = T.catalog_name("clientes_legado", f"{sf001}/clientes_legado.parquet")
    again = T.backfill_stamp(spark, table, now=dt.datetime(2025, 8, 5, 0, 0, 0, 456000))
    assert {str(r[0]) for r in again.select("updated_at").distinct().collect()} == {"2025-08-04 00:00:00.123000"}


def test_ensure_creates_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    assert ensure_table(store, ORDERS) is True
    assert ensure_table(store, ORDERS) is False
    assert store.read(ORDERS).count() == 0
    assert store.read(ORDERS).columns == ORDERS.columns


def test_created_table_is_declared_in_the_catalog(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    ensure_table(store, STORES)
    table = store.catalog_table("lojas")
    declared = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    assert "VARCHAR(80)" in declared and "CHAR(2)" in declared
    insert = f"INSERT INTO {table} PARTITION (carga = 'a') VALUES (1, '{{}}', 'Natal', 'RN', TIMESTAMP_NTZ '2025-08-04 00:00:00')"
    with pytest.raises(Exception, match="(?i)exceed"):
        spark.sql(insert.format("x" * 81))
    assert store.read(STORES).count() == 0
    spark.sql(insert.format("x" * 80))
    assert ensure_table(store, STORES) is False
    assert store.read(STORES).count() == spark.table(table).count() == 1
    store.write_run(store.read(STORES).withColumn("id_loja", F.lit(2)), STORES, "b")
    assert declare_table(store, STORES) == table
    assert sorted(r.id_loja for r in spark.table(table).collect()) == [1, 2]


def test_state_padding(spark):
    lojas = spark.createDataFrame(
        [(1, "S", None), (2, "SP", None), (3, "SPX", None), (4, "x" * 81, None)],
        "id_loja long, estado string, nome_loja string",
    ).selectExpr("id_loja", "nome_loja", "CAST(NULL AS STRING) AS cidade", "estado",
                 "TIMESTAMP_NTZ '2025-08-04 00:00:00' AS updated_at")
    out = {r.id_loja: (r.estado, list(r.violacoes)) for r in T.conform_stores(lojas).collect()}
    assert out[1] == ("S ", []) and out[2] == ("SP", []) and out[3] == ("SPX", ["estado_longo"])


def test_successive_watermarks_export_each_stamp_once(spark, sf001, tmp_path):
    from retailforge.spec import RETAIL_TABLES
    tables = {s.name: spark.read.parquet(f"{sf001}/{s.name}.parquet") for s in RETAIL_TABLES}
    marks = [dt.datetime(2025, 6, 1), None, None]
    exported = []
    for i in range(3):
        since = marks[i]
        out = str(tmp_path / f"x{i}")
        rows = T.export_changed(T.rows_changed_since(tables, since), out, since)
        exported += [(r.tabela, r.id, r.updated_at) for r in rows.collect()]
        nxt = spark.read.parquet(f"{out}/marca").first()[0]
        if i + 1 < len(marks):
            marks[i + 1] = nxt
    assert len(exported) == len(set(exported))
    everything = T.rows_changed_since(tables, dt.datetime(2025, 6, 1)).count()
    assert len(exported) == everything


def test_corrections_restamp_exactly_the_corrected_rows(spark, sf001):
    from retailforge.plans import tables
    from tests.oracle import assert_same, duck
    assert_same(tables.correct_store_states(spark, sf001), duck(sf001), tables.CORRECT_STORE_STATES_SQL)
    assert_same(tables.correct_customer_emails(spark, sf001), duck(sf001), tables.CORRECT_CUSTOMER_EMAILS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standard_contacts_match_sql(spark, data_root, folder):
    from retailforge.plans import tables
    from tests.oracle import assert_same, duck
    data_dir = f"{data_root}/{folder}"
    assert_same(tables.standardize_customer_contacts(spark, data_dir), duck(data_dir), tables.STANDARDIZE_CUSTOMER_CONTACTS_SQL)


def test_only_misspelt_state_codes_are_repaired(spark, tmp_path):
    """Made-up codes: case and white space are repaired, what is no state code after that stays."""
    import datetime as dt
    from retailforge.plans.tables import CONTACTS_NOW, correct_store_states
    old = dt.datetime(2025, 8, 1)
    codes = ["SP", "sp", " SP ", " rj\t", "x ", "XX", "", None]
    rows = [(i, "n", "c", code, old) for i, code in enumerate(codes)]
    spark.createDataFrame(rows, "id_loja long, nome_loja string, cidade string, estado string, updated_at timestamp_ntz").write.parquet(f"{tmp_path}/lojas.parquet")
    got = correct_store_states(spark, str(tmp_path))
    assert [r.estado for r in got.orderBy("id_loja").collect()] == ["SP", "SP", "SP", "RJ", "x ", "XX", "", None]
    assert {r.id_loja for r in got.where("updated_at > TIMESTAMP_NTZ '2025-08-01'").collect()} == {1, 2, 3}
    assert {r.updated_at for r in got.collect()} == {old, CONTACTS_NOW}
    got.write.parquet(f"{tmp_path}/again/lojas.parquet")
    assert sorted(map(str, correct_store_states(spark, f"{tmp_path}/again").collect())) == sorted(map(str, got.collect()))
