"""Merged and masked customers."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from retailforge.functions.mask import permuted_number
from retailforge.functions.text import normalize_email, normalize_phone
from retailforge.plans import customers as C

from .oracle import assert_same, duck

CUSTOMER = "id_cliente long, nome string, email string, telefone string, data_cadastro date, updated_at timestamp_ntz"
ORDER = "id_pedido long, id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string, updated_at timestamp_ntz"
OLD = dt.datetime(2025, 8, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(C.merge_duplicate_customers(spark, data_dir), duck(data_dir), C.MERGE_DUPLICATE_CUSTOMERS_SQL)


def test_merge_moves_orders_and_settles(spark, tmp_path):
    """Made-up customers: 2, 5 and 7 are one person; a middle name does not matter, an accent does."""
    day = dt.date(2025, 1, 2)
    people = [(2, "Ana Lima", "A@x.com", None, None, OLD), (5, " ana B. LIMA ", "a@x.com ", None, day, OLD), (7, "Ana Lima", "a@x.com", "11", dt.date(2025, 3, 3), OLD),
              (8, "Aná Lima", "a@x.com", None, None, OLD), (9, None, "a@x.com", None, None, OLD), (10, "Ana Lima", " ", None, None, OLD), (11, "Ana Lima", " ", None, None, OLD)]
    orders = [(i, c, 1, day, None, "pago", OLD) for i, c in enumerate([2, 5, 7, 7, 8, None, 99])]
    clientes, pedidos = C.merge_duplicates(spark.createDataFrame(people, CUSTOMER), spark.createDataFrame(orders, ORDER), f"{tmp_path}/one")
    got = {r.id_cliente: r for r in clientes.collect()}
    assert set(got) == {2, 8, 9, 10, 11} and (got[2].nome, got[2].telefone, got[2].data_cadastro) == ("Ana Lima", "11", day)
    assert [i for i, r in got.items() if r.updated_at == C.MERGE_NOW] == [2]
    assert [(r.id_cliente, r.updated_at == C.MERGE_NOW) for r in pedidos.orderBy("id_pedido").collect()] == [
        (2, False), (2, True), (2, True), (2, True), (8, False), (None, False), (99, False)]
    assert {(r.id_cliente, r.id_mantido) for r in spark.read.parquet(f"{tmp_path}/one/trocas").collect()} == {(5, 2), (7, 2)}
    again = C.merge_duplicates(clientes, pedidos, f"{tmp_path}/two", dt.datetime(2026, 1, 1))
    for before, after in zip((clientes, pedidos), again):
        assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_masked_contacts_are_shared_exactly_where_they_were(spark, sf001):
    clientes = spark.read.parquet(f"{sf001}/clientes.parquet")
    masked = C.mask(clientes)
    new = {r.id_cliente: r for r in masked.collect()}
    old = clientes.withColumn("e", F.lower(F.coalesce(normalize_email("email"), F.when(F.col("email").isNotNull(), "")))).withColumn("t", normalize_phone("telefone")).collect()
    assert len(new) == len(old)
    for value, known in (("email", "e"), ("telefone", "t")):
        pairs = {(r[known], new[r.id_cliente][value]) for r in old if r[known] is not None}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    stored = {r.e for r in old}
    for r in old:
        n = new[r.id_cliente]
        assert [r[c] is None for c in ("nome", "email", "telefone")] == [n[c] is None for c in ("nome", "email", "telefone")]
        assert (n.data_cadastro, n.updated_at) == (r.data_cadastro, r.updated_at)
        assert n.nome is None or n.nome.lower() != r.nome.strip().lower() and len(n.nome) <= 100
        assert n.email is None or re.fullmatch(r"[^@]{1,80}@example\.(com|net|org)", n.email) and n.email not in stored
        assert n.telefone is None or re.fullmatch(r"[0-9 +()-]{1,30}", n.telefone) and re.sub(r"\D", "", n.telefone) != re.sub(r"\D", "", r.telefone)
    assert sorted(map(str, C.mask(clientes.repartition(7)).collect())) == sorted(map(str, new.values()))
    assert not {r.email for r in C.mask(clientes, seed=7).collect() if r.email} & {r.email for r in new.values()}
    # Masking a mixture of stored and masked customers still gives emails that none of them has.
    both = clientes.union(masked.withColumn("id_cliente", -F.col("id_cliente")))
    assert C.mask(both).join(both, "email", "left_semi").isEmpty()


@pytest.mark.parametrize("first,step", [(10**9, 7919), (10**10, 104729), (11999999999 - 3 * 9999, 3)])
def test_numbers_are_permuted_without_fixed_points(spark, first, step):
    numbers = spark.range(10000).select((F.lit(first) + F.col("id") * step).cast("string").alias("n"))
    got = numbers.select("n", permuted_number(3, F.col("n")).alias("m")).collect()
    assert len({r.m for r in got}) == 10000 and all(r.m != r.n and len(r.m) == len(r.n) and r.m[0] != "0" for r in got)
