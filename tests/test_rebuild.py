"""Tables loaded anew: refusals cascade, and a second run changes nothing."""

import pytest

from retailforge.plans.rebuild import REBUILD_RETAIL_TABLES_SQL, rebuild_retail_tables, rebuild_tables
from retailforge.spec import RETAIL_TABLES

from .oracle import assert_same, duck


def test_orders_match_sql(spark, sf001):
    assert_same(rebuild_retail_tables(spark, sf001), duck(sf001), REBUILD_RETAIL_TABLES_SQL)


def test_a_second_run_refuses_nothing_and_keeps_all_keys(spark, sf0001, tmp_path):
    tables = {s.name: spark.read.parquet(f"{sf0001}/{s.name}.parquet") for s in RETAIL_TABLES}
    once = rebuild_tables(tables, f"{tmp_path}/one")
    taken = {s.name: once.read(s) for s in RETAIL_TABLES}
    twice = rebuild_tables(taken, f"{tmp_path}/two")
    for s in RETAIL_TABLES:
        refused = [spark.read.parquet(f"{tmp_path}/{n}/quarentena/{s.name}").count() for n in ("one", "two")]
        assert refused == [tables[s.name].count() - taken[s.name].count(), 0]
        assert sorted(map(str, twice.read(s).collect())) == sorted(map(str, taken[s.name].collect()))
    assert spark.read.parquet(f"{tmp_path}/one/quarentena/lojas").count() > 0
    assert "varchar(20)" in spark.sql(f"SHOW CREATE TABLE {once.catalog_table('pedidos')}").first()[0].lower()
    with pytest.raises(ValueError):
        rebuild_tables(tables, f"{tmp_path}/one")
