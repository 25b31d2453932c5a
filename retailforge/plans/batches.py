"""Validation and loading of incoming order and customer batches.

A line is one distinct (id_lote, linha): redeliveries are identical copies.
One aggregation per batch file both removes the copies and counts deliveries,
so the raw rows are shuffled once. A batch is accepted only when none of its
lines breaks a rule; accepted lines are keyed, stamped and appended in one
write job, as the run's own partition of the table store: the commit makes all
of them visible at once or none, and the table then holds its old rows plus
exactly these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents_half_up, to_stored_amount
from ..functions.sql import cents_sql, email_key_sql, trimmed_length_sql
from ..functions.text import normalize_email, too_long
from ..functions.timeutil import stamp_literal
from ..operators.audit import stamp_default
from ..operators.constraints import amount_rule, check_foreign_key, violations, with_parent_flag
from ..operators.keys import assign_identity
from ..session import new_work_path, shared_dir
from ..sources.parquet import read_table
from ..sources.tables import TableStore, path_exists, refuse_taken_keys
from ..spec import CUSTOMERS, LONG_RULE, ORDERS

LOAD_NOW = dt.datetime(2025, 8, 5, 0, 0, 0, 456000)
LINE = ["id_lote", "linha"]
ORDER_LINE_VALUES = ["id_cliente", "id_loja", "data_pedido", "valor_total", "status"]
CUSTOMER_LINE_VALUES = ["nome", "email", "telefone", "data_cadastro"]


def distinct_lines(raw: DataFrame, values: list[str]) -> DataFrame:
    """One row per line with its values and ``entregas``, the number of deliveries.

    Copies of a line are identical, so grouping by the line and its values
    yields one row per line; all grouping columns are keys, which keeps the
    aggregation hash-based (string values in an aggregation buffer would force
    a sort-based one).
    """
    return raw.groupBy(*LINE, *values).agg(F.count(F.lit(1)).alias("entregas"))


# --- order lines ----------------------------------------------------------------------------

def order_line_checks(lines: DataFrame, clientes: DataFrame, lojas: DataFrame) -> DataFrame:
    """Add the rounded amount and ``violacoes`` to every order line."""
    flagged = with_parent_flag(lines, "id_cliente", clientes, "id_cliente", "_sem_cliente")
    flagged = with_parent_flag(flagged, "id_loja", lojas, "id_loja", "_sem_loja")
    rounded = cents_half_up("valor_total")
    rules = [
        ("cliente_inexistente", F.col("_sem_cliente")),
        ("loja_inexistente", F.col("_sem_loja")),
        amount_rule(rounded),
        (LONG_RULE["status"], too_long("status", ORDERS.widths["status"])),
    ]
    return flagged.withColumn("violacoes", violations(rules)).withColumn("_valor", to_stored_amount(rounded)).drop(
        "_sem_cliente", "_sem_loja"
    )


def _order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "pedidos_novos")
    return order_line_checks(
        distinct_lines(raw, ORDER_LINE_VALUES), read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "lojas")
    )


def batch_report(lines: DataFrame) -> DataFrame:
    """Per batch: rows delivered, distinct lines, violating lines, accepted."""
    bad = F.size("violacoes") > 0
    return (
        lines.groupBy("id_lote")
        .agg(
            F.sum("entregas").cast("bigint").alias("linhas_recebidas"),
            F.count(F.lit(1)).alias("linhas_distintas"),
            F.count(F.when(bad, 1)).alias("linhas_invalidas"),
        )
        .withColumn("aceito", F.col("linhas_invalidas") == 0)
    )


def order_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming order batch: rows delivered, distinct lines, violating lines, accepted."""
    return batch_report(_order_lines(spark, data_dir))


_ORDER_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT id_lote, linha, id_cliente, id_loja, data_pedido, valor_total, status FROM pedidos_novos),
v AS (
  SELECT l.*, {cents_sql('l.valor_total')} AS r,
    list_sort(list_filter([
      CASE WHEN l.id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = l.id_cliente) THEN 'cliente_inexistente' END,
      CASE WHEN l.id_loja IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lojas s WHERE s.id_loja = l.id_loja) THEN 'loja_inexistente' END,
      CASE WHEN abs({cents_sql('l.valor_total')}) > 99999999.99 THEN 'valor_fora_do_limite' END,
      CASE WHEN {trimmed_length_sql('l.status')} > 20 THEN 'status_longo' END
    ], lambda x: x IS NOT NULL)) AS violacoes
  FROM l
)
"""

ORDER_BATCH_REPORT_SQL = _ORDER_LINES_SQL + """
SELECT b.id_lote, b.linhas_recebidas, count(*) AS linhas_distintas, count(*) FILTER (WHERE len(v.violacoes) > 0) AS linhas_invalidas,
       count(*) FILTER (WHERE len(v.violacoes) > 0) = 0 AS aceito
FROM v JOIN (SELECT id_lote, count(*) AS linhas_recebidas FROM pedidos_novos GROUP BY 1) b ON b.id_lote = v.id_lote
GROUP BY b.id_lote, b.linhas_recebidas
"""


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order lines that break a write rule, with the sorted rule names."""
    return _order_lines(spark, data_dir).where(F.size("violacoes") > 0).select(*LINE, "violacoes")


QUARANTINE_ORDER_LINES_SQL = _ORDER_LINES_SQL + "SELECT id_lote, linha, violacoes FROM v WHERE len(violacoes) > 0"


def order_foreign_key_orphans(lines: DataFrame, clientes: DataFrame, lojas: DataFrame) -> DataFrame:
    parts = []
    for column, parent, name in (("id_cliente", clientes, "id_cliente"), ("id_loja", lojas, "id_loja")):
        orphans = check_foreign_key(lines, column, parent, column)
        parts.append(orphans.select(*LINE, F.lit(name).alias("coluna"), F.col(column).cast("bigint").alias("valor")))
    return parts[0].unionByName(parts[1])


def check_order_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order lines whose customer or store reference has no parent, one row per column."""
    lines = read_table(spark, data_dir, "pedidos_novos").select(*LINE, "id_cliente", "id_loja").distinct()
    return order_foreign_key_orphans(lines, read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "lojas"))


CHECK_ORDER_FOREIGN_KEYS_SQL = """
WITH l AS (SELECT DISTINCT id_lote, linha, id_cliente, id_loja FROM pedidos_novos)
SELECT id_lote, linha, 'id_cliente' AS coluna, id_cliente AS valor FROM l
WHERE id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = l.id_cliente)
UNION ALL
SELECT id_lote, linha, 'id_loja', id_loja FROM l
WHERE id_loja IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lojas s WHERE s.id_loja = l.id_loja)
"""


def conform_orders(raw: DataFrame) -> DataFrame:
    """Every incoming row coerced to stored types, with its type and width violations."""
    rounded = cents_half_up("valor_total")
    rules = [amount_rule(rounded), (LONG_RULE["status"], too_long("status", ORDERS.widths["status"]))]
    return raw.select(*LINE, to_stored_amount(rounded).alias("valor_total"), "status", violations(rules).alias("violacoes"))


def conform_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming order row with its rounded amount and its type and width violations."""
    return conform_orders(read_table(spark, data_dir, "pedidos_novos"))


CONFORM_ORDER_BATCH_SQL = f"""
SELECT id_lote, linha,
  CASE WHEN abs({cents_sql('valor_total')}) <= 99999999.99 THEN CAST({cents_sql('valor_total')} AS DECIMAL(10,2)) END AS valor_total,
  status,
  list_sort(list_filter([
    CASE WHEN abs({cents_sql('valor_total')}) > 99999999.99 THEN 'valor_fora_do_limite' END,
    CASE WHEN {trimmed_length_sql('status')} > 20 THEN 'status_longo' END], lambda x: x IS NOT NULL)) AS violacoes
FROM pedidos_novos
"""


def repeated_lines(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*LINE).agg(F.count(F.lit(1)).alias("entregas")).where(F.col("entregas") > 1)


def repeated_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order lines delivered more than once, with the number of deliveries."""
    return repeated_lines(read_table(spark, data_dir, "pedidos_novos"))


REPEATED_BATCH_LINES_SQL = "SELECT id_lote, linha, count(*) AS entregas FROM pedidos_novos GROUP BY 1, 2 HAVING count(*) > 1"


def assign_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for every incoming row (copies included), continuing pedidos."""
    raw = read_table(spark, data_dir, "pedidos_novos").select(*LINE)
    return assign_identity(raw, "id_pedido", LINE, existing=read_table(spark, data_dir, "pedidos")).select(*LINE, "id_pedido")


ASSIGN_ORDER_KEYS_SQL = """
SELECT id_lote, linha, (SELECT coalesce(max(id_pedido), 0) FROM pedidos) + row_number() OVER (ORDER BY id_lote, linha) AS id_pedido
FROM pedidos_novos
"""


def accepted_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into lines of accepted batches and lines of rejected batches."""
    rejected_batches = lines.where(F.size("violacoes") > 0).select("id_lote").distinct()
    accepted = lines.join(rejected_batches, "id_lote", "left_anti")
    rejected = lines.join(rejected_batches, "id_lote", "left_semi")
    return accepted, rejected


def append_batches(
    lines: DataFrame,
    spec,
    store: TableStore,
    run_id: str,
    quarantine_path: str,
    now: dt.datetime,
    values: list[str],
) -> DataFrame:
    """Key and stamp accepted lines, append them to the store as run ``run_id``, quarantine the rest.

    Keys continue the largest key outside this run, so running the same run
    again replaces its partition with the same rows, and lines that are already
    in quarantine are not added to it again. If another writer has meanwhile
    taken one of the keys, nothing is appended. Returns the appended rows with
    their line identity (id_lote, linha).
    """
    shared_dir(lines.sparkSession)
    # Checked once and kept in the shared checkpoint folder: the split, the keys and
    # the writes all read these rows, and a lost executor does not recompute them.
    accepted, rejected = accepted_lines(lines.checkpoint(eager=True))
    rejected = rejected.select(*LINE, "violacoes")
    if path_exists(store.spark, quarantine_path):
        rejected = rejected.join(store.spark.read.schema(rejected.schema).parquet(quarantine_path).select(*LINE), LINE, "left_anti")
    rejected.write.mode("append").parquet(quarantine_path)
    keyed = assign_identity(accepted, spec.key, LINE, existing=store.read(spec, exclude_run=run_id))
    rows = keyed.select(*LINE, spec.key, *values, stamp_literal(now).alias(spec.audit_column)).checkpoint(eager=True)
    refuse_taken_keys(store.read(spec, exclude_run=run_id), rows, spec)
    store.write_run(rows, spec, run_id)
    return rows


def append_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted order batches to a new pedidos increment under the shared folder."""
    lines = _order_lines(spark, data_dir).withColumn("valor_total", F.col("_valor")).drop("_valor")
    root = new_work_path(spark, "append_order_batches")
    store = TableStore(spark, f"{root}/db", base_dir=data_dir)
    rows = append_batches(
        lines, ORDERS, store, "lotes", f"{root}/quarentena", LOAD_NOW,
        ["id_cliente", "id_loja", "data_pedido", "valor_total", "status"],
    )
    return rows.select(*ORDERS.columns)


APPEND_ORDER_BATCHES_SQL = _ORDER_LINES_SQL + """
, ok AS (SELECT * FROM v WHERE id_lote NOT IN (SELECT id_lote FROM v WHERE len(violacoes) > 0))
SELECT (SELECT coalesce(max(id_pedido), 0) FROM pedidos) + row_number() OVER (ORDER BY id_lote, linha) AS id_pedido,
       id_cliente, id_loja, data_pedido, CAST(r AS DECIMAL(10,2)) AS valor_total, status,
       TIMESTAMP '2025-08-05 00:00:00.456' AS updated_at
FROM ok
"""


# --- customer lines -------------------------------------------------------------------------

def customer_width_violations() -> "F.Column":
    return violations([(LONG_RULE[c], too_long(c, w)) for c, w in CUSTOMERS.widths.items()])


def _customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "clientes_novos")
    return distinct_lines(raw, CUSTOMER_LINE_VALUES).withColumn("violacoes", customer_width_violations())


def customer_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming customer batch: rows delivered, distinct lines, violating lines, accepted."""
    return batch_report(_customer_lines(spark, data_dir))


def _customer_violations_sql(prefix: str = "") -> str:
    return (
        "list_sort(list_filter(["
        + ", ".join(
            f"CASE WHEN {trimmed_length_sql(prefix + c)} > {w} THEN '{LONG_RULE[c]}' END" for c, w in CUSTOMERS.widths.items()
        )
        + "], lambda x: x IS NOT NULL))"
    )


_CUSTOMER_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT id_lote, linha, nome, email, telefone, data_cadastro FROM clientes_novos),
v AS (SELECT l.*, {_customer_violations_sql('l.')} AS violacoes FROM l)
"""

CUSTOMER_BATCH_REPORT_SQL = _CUSTOMER_LINES_SQL + """
SELECT b.id_lote, b.linhas_recebidas, count(*) AS linhas_distintas, count(*) FILTER (WHERE len(v.violacoes) > 0) AS linhas_invalidas,
       count(*) FILTER (WHERE len(v.violacoes) > 0) = 0 AS aceito
FROM v JOIN (SELECT id_lote, count(*) AS linhas_recebidas FROM clientes_novos GROUP BY 1) b ON b.id_lote = v.id_lote
GROUP BY b.id_lote, b.linhas_recebidas
"""


def quarantine_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming customer lines wider than the stored widths, with the sorted rule names."""
    return _customer_lines(spark, data_dir).where(F.size("violacoes") > 0).select(*LINE, "violacoes")


QUARANTINE_CUSTOMER_LINES_SQL = _CUSTOMER_LINES_SQL + "SELECT id_lote, linha, violacoes FROM v WHERE len(violacoes) > 0"


def conform_customer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming customer row with the width rules it breaks."""
    return read_table(spark, data_dir, "clientes_novos").select(*LINE, customer_width_violations().alias("violacoes"))


CONFORM_CUSTOMER_BATCH_SQL = f"SELECT id_lote, linha, {_customer_violations_sql()} AS violacoes FROM clientes_novos"


def append_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted customer batches to a new clientes increment under the shared folder."""
    root = new_work_path(spark, "append_customer_batches")
    store = TableStore(spark, f"{root}/db", base_dir=data_dir)
    rows = append_batches(
        _customer_lines(spark, data_dir), CUSTOMERS, store, "lotes", f"{root}/quarentena", LOAD_NOW,
        CUSTOMER_LINE_VALUES,
    )
    return rows.select(*CUSTOMERS.columns)


APPEND_CUSTOMER_BATCHES_SQL = _CUSTOMER_LINES_SQL + """
, ok AS (SELECT * FROM v WHERE id_lote NOT IN (SELECT id_lote FROM v WHERE len(violacoes) > 0))
SELECT (SELECT coalesce(max(id_cliente), 0) FROM clientes) + row_number() OVER (ORDER BY id_lote, linha) AS id_cliente,
       nome, email, telefone, data_cadastro, TIMESTAMP '2025-08-05 00:00:00.456' AS updated_at
FROM ok
"""


def stamp_incoming_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming customer row with the insert stamp a column default gives."""
    return stamp_default(read_table(spark, data_dir, "clientes_novos"), "updated_at", dt.datetime(2025, 8, 5, 0, 0, 0, 123600))


STAMP_DEFAULT_SQL = "SELECT *, TIMESTAMP '2025-08-05 00:00:00.123' AS updated_at FROM clientes_novos"


def known_customer_emails(lines: DataFrame, clientes: DataFrame) -> DataFrame:
    incoming = lines.select(*LINE, normalize_email("email").alias("email_normalizado")).where(
        F.col("email_normalizado").isNotNull()
    )
    stored = clientes.select("id_cliente", normalize_email("email").alias("email_normalizado")).where(
        F.col("email_normalizado").isNotNull()
    )
    return incoming.join(stored, "email_normalizado").select(*LINE, "id_cliente", "email_normalizado")


def incoming_customers_already_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming customer lines whose normalised email belongs to a stored customer."""
    lines = read_table(spark, data_dir, "clientes_novos").select(*LINE, "email").distinct()
    return known_customer_emails(lines, read_table(spark, data_dir, "clientes"))


INCOMING_CUSTOMERS_ALREADY_KNOWN_SQL = f"""
WITH l AS (SELECT DISTINCT id_lote, linha, {email_key_sql('email')} AS e FROM clientes_novos),
c AS (SELECT id_cliente, {email_key_sql('email')} AS e FROM clientes)
SELECT l.id_lote, l.linha, c.id_cliente, l.e AS email_normalizado FROM l JOIN c ON l.e = c.e
"""
