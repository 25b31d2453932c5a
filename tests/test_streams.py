import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retailforge.plans import streams as S
from retailforge.plans.batches import append_customer_batches, append_order_batches
from retailforge.plans.change_feed import apply_order_changes
from retailforge.sources.tables import TableStore
from retailforge.streaming.changes import ChangeStream


def _split(src: str, dest: str, pieces: int) -> None:
    """Cut a table into files in arrival order, so one batch can span several files."""
    os.makedirs(dest)
    t = pq.read_table(src)
    step = -(-t.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(t.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def _values(df, cols):
    return sorted(repr(tuple(r[c] for c in cols)) for r in df.collect())


def test_apply_stream_matches_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _split(f"{sf001}/alteracoes_pedidos.parquet", landing, 5)
    schema = spark.read.parquet(f"{sf001}/alteracoes_pedidos.parquet").schema
    root = str(tmp_path / "stream")
    # A first run sees only part of the files; a restart picks up the rest.
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for f in sorted(os.listdir(landing))[:2]:
        os.link(f"{landing}/{f}", f"{partial}/{f}")
    ChangeStream(spark, root, schema).run(partial, max_files_per_trigger=1)
    for f in sorted(os.listdir(landing))[2:]:
        os.link(f"{landing}/{f}", f"{partial}/{f}")
    stream = ChangeStream(spark, root, schema)
    stream.run(partial, max_files_per_trigger=1)
    got = stream.current(spark.read.parquet(f"{sf001}/pedidos.parquet"))
    want = apply_order_changes(spark, sf001)
    cols = ["id_pedido", "id_cliente", "id_loja", "data_pedido", "valor_total", "status"]
    assert _values(got, cols) == _values(want, cols)
    unchanged = got.join(want.where("updated_at < TIMESTAMP_NTZ '2025-08-05 00:00:00.456'"), "id_pedido", "left_semi")
    assert unchanged.count() == want.where("updated_at < TIMESTAMP_NTZ '2025-08-05 00:00:00.456'").count()


def test_order_stream_matches_batch_append(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _split(f"{sf001}/pedidos_novos.parquet", landing, 7)
    root = str(tmp_path / "ingest")
    store = TableStore(spark, f"{root}/db", base_dir=sf001)
    schema = spark.read.parquet(f"{sf001}/pedidos_novos.parquet").schema
    clientes, lojas = spark.read.parquet(f"{sf001}/clientes.parquet"), spark.read.parquet(f"{sf001}/lojas.parquet")
    ingest = S.order_ingest(spark, store, root, schema, clientes, lojas)
    ingest.run(landing, max_files_per_trigger=2)
    # Running again after the end writes nothing new.
    ingest.run(landing, max_files_per_trigger=2)
    got = ingest.result()
    want = append_order_batches(spark, sf001)
    cols = ["id_cliente", "id_loja", "data_pedido", "valor_total", "status"]
    assert _values(got, cols) == _values(want, cols)
    keys = [r.id_pedido for r in got.collect()]
    top = spark.read.parquet(f"{sf001}/pedidos.parquet").agg(F.max("id_pedido")).first()[0]
    assert len(set(keys)) == len(keys) and min(keys) > top
    assert store.read(ingest.spec).count() == spark.read.parquet(f"{sf001}/pedidos.parquet").count() + len(keys)


def test_registered_customer_stream(spark, sf001):
    got = S.stream_customer_batches(spark, sf001)
    want = append_customer_batches(spark, sf001)
    cols = ["nome", "email", "telefone", "data_cadastro"]
    assert _values(got, cols) == _values(want, cols)


def test_late_older_change_keeps_apply_time(spark, tmp_path):
    import datetime as dt
    import time
    # Made-up feed: order 1 changes at 10:00, then an older change (09:00) arrives late.
    schema = "id_alteracao long, id_pedido long, status string, valor_total decimal(10,2), alterado_em timestamp_ntz, recebido_em timestamp_ntz"
    landing = tmp_path / "landing"
    first = spark.createDataFrame([(2, 1, "pago", None, dt.datetime(2025, 8, 4, 10), dt.datetime(2025, 8, 4, 10))], schema)
    late = spark.createDataFrame([(3, 1, "cancelado", None, dt.datetime(2025, 8, 4, 9), dt.datetime(2025, 8, 4, 12))], schema)
    first.coalesce(1).write.parquet(str(landing / "a"))
    stream = ChangeStream(spark, str(tmp_path / "s"), first.schema)
    stream.run(str(landing / "*"))
    applied = stream.latest().first().aplicado_em
    time.sleep(0.01)
    late.coalesce(1).write.parquet(str(landing / "b"))
    stream.run(str(landing / "*"))
    row = stream.latest().first()
    assert spark.read.parquet(stream.latest_path).count() == 2  # the late change was processed
    assert row.status == "pago" and row.id_alteracao == 2 and row.aplicado_em == applied


def test_late_pieces_settle_their_whole_batch_again(spark, tmp_path, sf0001):
    import datetime as dt
    schema = spark.read.parquet(f"{sf0001}/clientes_novos.parquet").schema
    t = dt.datetime(2025, 8, 5, 2)
    line = lambda lote, linha, nome: (lote, linha, nome, f"{linha}@example.com", None, None, t)
    landing, root = tmp_path / "landing", str(tmp_path / "ingest")

    def arrive(name, *lines):
        """Made-up customer lines land; the stream starts anew, takes them and stops."""
        spark.createDataFrame(list(lines), schema).coalesce(1).write.parquet(str(landing / name))
        ingest = S.customer_ingest(spark, TableStore(spark, f"{root}/db", base_dir=sf0001), root, schema)
        ingest.run(str(landing / "*"))
        lines = {(r.id_lote, r.linha): r.id_cliente for r in ingest.result().collect()}
        stored = ingest.store.read_runs(ingest.spec).select("id_cliente").collect()
        assert sorted(r.id_cliente for r in stored) == sorted(lines.values())
        return lines, {(r.id_lote, r.linha) for r in ingest.quarantined().collect() if r.violacoes}

    first, _ = arrive("a", line(1, 1, "Ana"), line(2, 1, "Caio"))
    assert set(first) == {(1, 1), (2, 1)}
    # A new line, and an old one delivered again, after the stop and after a later batch began.
    second, _ = arrive("b", line(1, 2, "Bia"), line(1, 1, "Ana"))
    assert set(second) == {(1, 1), (1, 2), (2, 1)} and first.items() <= second.items() and len(set(second.values())) == 3
    third, bad = arrive("c", line(1, 3, "D" * 101), line(3, 1, "Eva"))
    assert set(third) == {(2, 1), (3, 1)} and bad == {(1, 3)} and third[3, 1] not in second.values()


def test_continuous_change_stream(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _split(f"{sf001}/alteracoes_pedidos.parquet", landing, 3)
    schema = spark.read.parquet(f"{sf001}/alteracoes_pedidos.parquet").schema
    stream = ChangeStream(spark, str(tmp_path / "s"), schema)
    query = stream.start(landing, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = stream.current(spark.read.parquet(f"{sf001}/pedidos.parquet"))
    want = apply_order_changes(spark, sf001)
    cols = ["id_pedido", "status", "valor_total"]
    assert _values(got, cols) == _values(want, cols)


def test_store_revenue_withdraws_replaced_changes_across_restarts(spark, sf001, tmp_path):
    from retailforge.streaming.revenue import RevenueStream

    from .oracle import assert_same, duck
    landing, seen, root = (str(tmp_path / n) for n in ("landing", "seen", "stream"))
    _split(f"{sf001}/alteracoes_pedidos.parquet", landing, 4)
    os.makedirs(seen)
    schema = spark.read.parquet(f"{sf001}/alteracoes_pedidos.parquet").schema
    pedidos = spark.read.parquet(f"{sf001}/pedidos.parquet")
    for names in (["part-000.parquet"], ["part-001.parquet", "part-003.parquet"], ["part-002.parquet"], []):
        for name in names:
            os.link(f"{landing}/{name}", f"{seen}/{name}")
        stream = RevenueStream(spark, root, schema, pedidos)
        stream.run(seen, max_files_per_trigger=2)
    assert_same(stream.totals(), duck(sf001), S.STREAM_STORE_REVENUE_SQL)


def test_a_stopped_epoch_is_counted_once(spark, sf0001, tmp_path, monkeypatch):
    from retailforge.streaming.revenue import RevenueStream

    from .oracle import assert_same, duck
    landing = str(tmp_path / "landing")
    _split(f"{sf0001}/alteracoes_pedidos.parquet", landing, 3)
    schema = spark.read.parquet(f"{sf0001}/alteracoes_pedidos.parquet").schema
    stream = RevenueStream(spark, str(tmp_path / "stream"), schema, spark.read.parquet(f"{sf0001}/pedidos.parquet"))
    settle = stream._settle

    def stop_after_writing(replaced, epoch):
        settle(replaced, epoch)
        if epoch == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stream, "_settle", stop_after_writing)
    try:
        stream.run(landing, max_files_per_trigger=1)
    except Exception as stopped:
        assert "stopped" in str(stopped)
    monkeypatch.undo()
    stream.run(landing, max_files_per_trigger=1)
    assert_same(stream.totals(), duck(sf0001), S.STREAM_STORE_REVENUE_SQL)


def test_an_epoch_reads_back_to_its_own_batches_only(spark):
    from retailforge.streaming.batches import BatchIngest
    settled = spark.createDataFrame([(1, 0), (2, 0), (2, 3), (3, 5)], "id_lote long, epoch long")
    since = lambda *lotes: BatchIngest.first_epoch(settled, spark.createDataFrame([(x,) for x in lotes], "id_lote long"), 7)
    assert (since(2, 3), since(3), since(3, 4), since(4)) == (0, 5, 5, 7)


def test_small_files_share_a_micro_batch(spark, sf0001, tmp_path, monkeypatch):
    """The number of micro-batches follows the amount of data that arrived, not the number of files."""
    from retailforge.streaming import files
    landing = str(tmp_path / "landing")
    _split(f"{sf0001}/alteracoes_pedidos.parquet", landing, 12)
    schema = spark.read.parquet(landing).schema
    sizes = [os.path.getsize(f"{landing}/{name}") for name in os.listdir(landing) if name.endswith(".parquet")]

    def epochs(name):
        stream = ChangeStream(spark, str(tmp_path / name), schema)
        stream.run(landing)
        return spark.read.parquet(stream.latest_path).select("epoch").distinct().count()

    assert epochs("whole") == 1
    monkeypatch.setattr(files, "BYTES_AT_ONCE", 4 * max(sizes))
    assert 2 <= epochs("parts") <= 4
