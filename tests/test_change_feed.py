import datetime as dt
import decimal

import pytest

from retailforge.plans import change_feed as C

from .oracle import assert_same, duck

CASES = [
    (C.latest_change_per_order, C.LATEST_CHANGE_PER_ORDER_SQL),
    (C.repeated_change_deliveries, C.REPEATED_CHANGE_DELIVERIES_SQL),
    (C.late_changes, C.LATE_CHANGES_SQL),
    (C.changes_for_missing_orders, C.CHANGES_FOR_MISSING_ORDERS_SQL),
    (C.order_status_history, C.ORDER_STATUS_HISTORY_SQL),
    (C.status_transitions, C.STATUS_TRANSITIONS_SQL),
    (C.out_of_order_changes, C.OUT_OF_ORDER_CHANGES_SQL),
    (C.apply_order_changes, C.APPLY_ORDER_CHANGES_SQL),
    (C.status_dwell_time, C.STATUS_DWELL_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_update_with_touch_table(spark):
    from retailforge.operators.audit import update_with_touch
    target = spark.createDataFrame(
        [(1, "pendente", "2025-08-04 00:00:00.123"), (2, "pago", "2025-08-04 00:00:00.123"),
         (3, "pago", "2025-08-04 00:00:00.123"), (4, "pago", "2025-08-04 00:00:00.123")],
        "id_pedido long, status string, updated_at string",
    ).selectExpr("id_pedido", "status", "CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at")
    changes = spark.createDataFrame([(1, "pago"), (2, "pago"), (3, None), (9, "pago")], "id_pedido long, status string")
    out = {r.id_pedido: (r.status, str(r.updated_at)) for r in
           update_with_touch(target, changes, "id_pedido", ["status"], now="2025-08-05 00:00:00.456789").collect()}
    t0, t1 = "2025-08-04 00:00:00.123000", "2025-08-05 00:00:00.456000"
    assert out == {1: ("pago", t1), 2: ("pago", t1), 3: (None, t1), 4: ("pago", t0)}


def test_update_with_touch_rejects_two_changes_for_one_key(spark):
    from retailforge.operators.audit import update_with_touch
    target = spark.createDataFrame([(1, "pago")], "id_pedido long, status string").selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at")
    changes = spark.createDataFrame([(1, "pago"), (1, "cancelado")], "id_pedido long, status string")
    with pytest.raises(ValueError):
        update_with_touch(target, changes, "id_pedido", ["status"], now="2025-08-05 00:00:00").collect()


def test_a_too_wide_change_is_refused_alone(spark, tmp_path):
    """Made-up changes: an order's last one is too wide, so the one before it stays in force, in the stream as well."""
    from retailforge.plans.change_feed import write_applied
    from retailforge.streaming.changes import ChangeStream
    at = lambda hour: dt.datetime(2025, 8, 4, hour)
    pedidos = spark.createDataFrame(
        [(i, None, None, None, None, "pendente", at(0)) for i in (1, 2)],
        "id_pedido long, id_cliente long, id_loja long, data_pedido date, valor_total decimal(10,2), status string, updated_at timestamp_ntz",
    )
    wide = (12, 1, "x" * 21, decimal.Decimal(9), at(2), at(2))
    feed = spark.createDataFrame(
        [(11, 1, "pago" + " " * 30, decimal.Decimal(5), at(1), at(1)), wide, wide, (13, 2, "y" * 21, None, at(1), at(1))],
        "id_alteracao long, id_pedido long, status string, valor_total decimal(10,2), alterado_em timestamp_ntz, recebido_em timestamp_ntz",
    )
    got = write_applied(pedidos, feed, f"{tmp_path}/out")
    values = lambda df: sorted((r.id_pedido, r.status.strip(), r.valor_total) for r in df.collect())
    assert values(got) == [(1, "pago", 5), (2, "pendente", None)]
    assert {r.id_pedido: r.updated_at for r in got.collect()} == {1: dt.datetime(2025, 8, 5, 0, 0, 0, 456000), 2: at(0)}
    refused = spark.read.parquet(f"{tmp_path}/out/quarentena").collect()
    assert sorted((r.id_alteracao, *r.violacoes) for r in refused) == [(12, "status_longo"), (13, "status_longo")]
    feed.coalesce(1).write.parquet(f"{tmp_path}/feed")
    stream = ChangeStream(spark, f"{tmp_path}/stream", feed.schema)
    stream.run(f"{tmp_path}/feed")
    assert values(stream.current(pedidos)) == values(got)


def test_changes_are_numbered_across_stretches(spark, monkeypatch):
    from retailforge.operators import changes
    monkeypatch.setattr(changes, "_STRETCH_BITS", 2)
    rows = [(i, 7 if i % 3 else i, i * 10, f"s{i}") for i in range(1, 30)]
    df = spark.createDataFrame(rows, "id_alteracao long, id_pedido long, alterado_em long, status string")
    got = {r.id_alteracao: r for r in changes.sequence_changes(df, carry=("status",)).collect()}
    hot = [r[0] for r in rows if r[1] == 7]
    assert [got[i].versao for i in hot] == list(range(1, len(hot) + 1))
    assert [got[i].next_status for i in hot] == [f"s{i}" for i in hot[1:]] + [None]
    assert not got[3].has_next and got[3].versao == 1 and got[3].next_at is None
