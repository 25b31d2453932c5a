"""Reports and keys on small hand-built rows with the usual dirt."""

import datetime as dt
import decimal

from retailforge.functions.text import normalize_email, normalize_phone, status_key
from retailforge.plans.reports import amount_buckets, order_totals_by_day, store_status_revenue, top_stores

D = decimal.Decimal
SCHEMA = "id_pedido long, id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string"


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_status_keys(spark):
    df = spark.createDataFrame([("PAGO",), (" pago ",), ("Pago ",), ("em análise",), (None,), (" Cancelado",)], "status string")
    assert [r[0] for r in df.select(status_key("status")).collect()] == ["pago", "pago", "pago", "em análise", None, "cancelado"]


def test_email_and_phone_keys(spark):
    df = spark.createDataFrame(
        [(" Ana@Example.COM ", "+55 (11) 98765-4321"), ("", "011 98765 4321"), (None, "12345"), ("x@y", "(11) 98765-4321")],
        "email string, telefone string",
    )
    got = [(r[0], r[1]) for r in df.select(normalize_email("email"), normalize_phone("telefone")).collect()]
    assert got == [("ana@example.com", "11987654321"), (None, "11987654321"), (None, None), ("x@y", "11987654321")]


def test_revenue_groups_with_dirt(spark):
    rows = [
        (1, 1, 1, dt.date(2024, 1, 1), D("10.00"), "pago"),
        (2, 1, 1, dt.date(2024, 1, 1), D("5.50"), " PAGO "),
        (3, 2, 1, dt.date(2024, 1, 2), None, "estornado"),
        (4, 2, None, dt.date(2024, 1, 2), D("7.00"), None),
        (5, 3, None, None, None, None),
    ]
    got = {(r.id_loja, r.status): (r.pedidos, r.receita) for r in store_status_revenue(_orders(spark, rows)).collect()}
    assert got == {(1, "pago"): (2, D("15.50")), (1, "estornado"): (1, None), (None, None): (2, D("7.00"))}


def test_daily_totals_skip_undated_and_zero_paid(spark):
    rows = [
        (1, 1, 1, dt.date(2024, 1, 1), D("10.00"), "pago"),
        (2, 1, 1, dt.date(2024, 1, 1), None, "Pago"),
        (3, 2, 1, dt.date(2024, 1, 2), D("3.00"), "cancelado"),
        (4, 2, 1, None, D("9.00"), "pago"),
    ]
    got = {r.data_pedido: tuple(r)[1:] for r in order_totals_by_day(_orders(spark, rows)).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 2, 0, 0, D("10.00")), dt.date(2024, 1, 2): (1, 0, 1, 0, D("0.00"))}


def test_top_stores_ties_and_missing_names(spark):
    rows = [(i, 1, store, dt.date(2024, 1, 1), D("10.00"), "pago") for i, store in enumerate([5, 3, 3, 5, 7, 9], 1)]
    rows.append((99, 1, 8, dt.date(2024, 1, 1), None, "pago"))
    lojas = spark.createDataFrame([(3, "Loja 3"), (5, "Loja 5")], "id_loja long, nome_loja string")
    got = [(r.posicao, r.id_loja, r.nome_loja, r.receita) for r in top_stores(_orders(spark, rows), lojas, k=3).orderBy("posicao").collect()]
    assert got == [(1, 3, "Loja 3", D("20.00")), (2, 5, "Loja 5", D("20.00")), (3, 7, None, D("10.00"))]


def test_histogram_negative_and_edges(spark):
    rows = [(i, 1, 1, None, D(v), "pago") for i, v in enumerate(["50.00", "1500.00", "-20.00", "99.99", "100.00"], 1)]
    got = {r.faixa: r.pedidos for r in amount_buckets(_orders(spark, rows)).collect()}
    assert got == {0: 2, 1500: 1, -100: 1, 100: 1}
