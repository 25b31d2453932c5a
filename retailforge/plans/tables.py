"""Table upkeep jobs: ensure tables, backfill the stamp column, migrate legacy rows,
conform widths and extract rows changed since a watermark."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql import email_key_sql, phone_key_sql, strip_space_sql, trimmed_length_sql
from ..functions.text import normalize_email, normalize_phone, strip_space, too_long, trimmed_length
from ..functions.timeutil import stamp_literal
from ..functions.vocab import STATE_CODES
from ..operators.audit import update_with_touch
from ..operators.constraints import violations
from ..session import new_work_path, shared_dir
from ..sources.parquet import read_table, table_path
from ..sources.tables import UTC_NOW, TableStore, catalog_name, ensure_column, ensure_table, lasting_stamp, register_table, timestamp_ntz_literal
from ..spec import CUSTOMERS, LONG_RULE, RETAIL_TABLES, STORES, TableSpec

MIGRATION_NOW = dt.datetime(2025, 8, 4, 0, 0, 0, 123000)
CONTACTS_NOW = dt.datetime(2025, 8, 5, 0, 0, 0, 456000)
CHANGED_SINCE = dt.datetime(2025, 8, 1, 0, 0, 0)


# --- ensure tables --------------------------------------------------------------------------

def ensure_tables(store: TableStore) -> DataFrame:
    """Create absent tables (parents first) and report created flag and row count per table."""
    rows = []
    for spec in RETAIL_TABLES:
        created = ensure_table(store, spec)
        rows.append(store.read(spec).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(spec.name).alias("tabela"), F.lit(created).alias("criada"), "linhas"))
    return reduce(DataFrame.unionByName, rows)


def ensure_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates absent tables; per table whether it was created and its row count."""
    return ensure_tables(TableStore(spark, new_work_path(spark, "ensure_retail_tables"), base_dir=data_dir))


ENSURE_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS tabela, false AS criada, count(*) AS linhas FROM {s.name}" for s in RETAIL_TABLES
)


# --- backfill the stamp column --------------------------------------------------------------

def backfill_stamp(spark: SparkSession, table: str, now: dt.datetime = MIGRATION_NOW) -> DataFrame:
    """Give a catalog table the updated_at column if it lacks it.

    Existing rows read ``now`` cut to milliseconds; rows inserted later without
    the column get their insert time. Calling again changes nothing: the first
    time is kept in the folder that ``spark.checkpoint.dir`` names, so another
    session with a later ``now`` gives the same stamps.
    """
    kept = f"{shared_dir(spark).rpartition('/')[0]}/retailforge/stamps/{table}"
    ensure_column(
        spark, table, "updated_at", "TIMESTAMP_NTZ", timestamp_ntz_literal(lasting_stamp(spark, kept, now)), insert_default=UTC_NOW,
    )
    return spark.table(table)


def backfill_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy customer extract with the updated_at column added (metadata only)."""
    location = table_path(data_dir, "clientes_legado")
    table = catalog_name("clientes_legado", location)
    register_table(spark, table, location)
    return backfill_stamp(spark, table)


BACKFILL_UPDATED_AT_SQL = "SELECT *, TIMESTAMP '2025-08-04 00:00:00.123' AS updated_at FROM clientes_legado"


# --- restamped corrections ------------------------------------------------------------------

def correct_rows(target: DataFrame, spec: TableSpec, corrected: dict[str, Column], now: dt.datetime = MIGRATION_NOW) -> DataFrame:
    """The table with ``corrected`` values; exactly the rows that these change are restamped."""
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(value) for c, value in corrected.items()])
    changes = target.where(differs).select(spec.key, *[value.alias(c) for c, value in corrected.items()])
    return update_with_touch(target, changes, spec.key, list(corrected), now, spec.audit_column)


def repaired_state() -> Column:
    """The state code in capitals and without outer white space where that makes it a valid one; else as it is."""
    code = F.upper(strip_space("estado"))
    return F.when(code.isin(STATE_CODES), code).otherwise(F.col("estado"))


def correct_store_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with misspelt state codes repaired, written to a new place; repaired rows carry the time of the update."""
    path = f"{new_work_path(spark, 'correct_store_states')}/lojas"
    correct_rows(read_table(spark, data_dir, "lojas"), STORES, {"estado": repaired_state()}, CONTACTS_NOW).write.parquet(path)
    return spark.read.parquet(path)


CORRECT_STORE_STATES_SQL = f"""
WITH n AS (SELECT *, upper({strip_space_sql('estado')}) AS code FROM lojas),
r AS (SELECT *, code IN ({", ".join(f"'{c}'" for c in STATE_CODES)}) AND code <> estado AS repaired FROM n)
SELECT id_loja, nome_loja, cidade, CASE WHEN repaired THEN code ELSE estado END AS estado,
       CASE WHEN repaired THEN TIMESTAMP '2025-08-05 00:00:00.456' ELSE updated_at END AS updated_at
FROM r
"""


def correct_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with emails in lower case and without outer white space; corrected rows carry the time of correction."""
    return correct_rows(read_table(spark, data_dir, "clientes"), CUSTOMERS, {"email": F.lower(strip_space("email"))})


CORRECT_CUSTOMER_EMAILS_SQL = f"""
WITH n AS (SELECT *, lower({strip_space_sql('email')}) AS e FROM clientes)
SELECT id_cliente, nome, e AS email, telefone, data_cadastro,
       CASE WHEN email <> e THEN TIMESTAMP '2025-08-04 00:00:00.123' ELSE updated_at END AS updated_at
FROM n
"""


def standard_contacts() -> dict[str, Column]:
    """One spelling of emails and phones; a value that has none stays as it is."""
    return {"email": F.coalesce(normalize_email("email"), F.col("email")), "telefone": F.coalesce(normalize_phone("telefone"), F.col("telefone"))}


def standardize_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with one spelling of emails and phones, written to a new place; changed rows carry the time of the update."""
    path = f"{new_work_path(spark, 'standardize_customer_contacts')}/clientes"
    correct_rows(read_table(spark, data_dir, "clientes"), CUSTOMERS, standard_contacts(), CONTACTS_NOW).write.parquet(path)
    return spark.read.parquet(path)


STANDARDIZE_CUSTOMER_CONTACTS_SQL = f"""
WITH n AS (SELECT *, coalesce({email_key_sql()}, email) AS e, coalesce({phone_key_sql()}, telefone) AS t FROM clientes)
SELECT id_cliente, nome, e AS email, t AS telefone, data_cadastro,
       CASE WHEN e <> email OR t <> telefone THEN TIMESTAMP '2025-08-05 00:00:00.456' ELSE updated_at END AS updated_at
FROM n
"""


# --- legacy migration -----------------------------------------------------------------------

def split_legacy(legado: DataFrame, clientes: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Legacy rows whose key is free (stamped, to insert) and rows whose key is taken."""
    keys = clientes.select("id_cliente")
    free = legado.join(keys, "id_cliente", "left_anti").select(
        *[c for c in CUSTOMERS.columns if c != "updated_at"], stamp_literal(now).alias("updated_at")
    )
    taken = legado.join(keys, "id_cliente", "left_semi")
    return free, taken


def merge_legacy(store: TableStore, legado: DataFrame, quarantine_path: str, now: dt.datetime = MIGRATION_NOW,
                 run_id: str = "legado") -> DataFrame:
    """Insert legacy customers with free keys into clientes; quarantine the others.

    Only the inserted rows are written (as their own partition); current
    customers are never rewritten or overwritten.
    """
    clientes = store.read(CUSTOMERS, exclude_run=run_id)
    free, taken = split_legacy(legado, clientes, now)
    taken.write.mode("errorifexists").parquet(quarantine_path)
    store.write_run(free, CUSTOMERS, run_id)
    return store.read(CUSTOMERS)


def merge_legacy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers after merging the legacy extract's rows whose key is free."""
    root = new_work_path(spark, "merge_legacy_customers")
    store = TableStore(spark, root, base_dir=data_dir)
    return merge_legacy(store, read_table(spark, data_dir, "clientes_legado"), f"{root}/quarentena_legado")


MERGE_LEGACY_CUSTOMERS_SQL = """
SELECT id_cliente, nome, email, telefone, data_cadastro, updated_at FROM clientes
UNION ALL
SELECT id_cliente, nome, email, telefone, data_cadastro, TIMESTAMP '2025-08-04 00:00:00.123'
FROM clientes_legado l WHERE NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = l.id_cliente)
"""


# --- store widths ---------------------------------------------------------------------------

def conform_stores(lojas: DataFrame) -> DataFrame:
    """Pad one-character state codes to CHAR(2) and list the rules each store breaks."""
    trimmed = F.rtrim("estado")
    estado = F.when(trimmed_length("estado") == 1, F.concat(trimmed, F.lit(" "))).otherwise(F.col("estado"))
    rules = [(LONG_RULE[c], too_long(c, w)) for c, w in STORES.widths.items()]
    rules.append(("updated_at_nulo", F.col("updated_at").isNull()))
    return lojas.select("id_loja", "nome_loja", "cidade", estado.alias("estado"), "updated_at", violations(rules).alias("violacoes"))


def conform_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with short state codes padded and the rules each store breaks."""
    return conform_stores(read_table(spark, data_dir, "lojas"))


CONFORM_STORE_TABLE_SQL = f"""
SELECT id_loja, nome_loja, cidade,
  CASE WHEN {trimmed_length_sql('estado')} = 1 THEN rtrim(estado, ' ') || ' ' ELSE estado END AS estado,
  updated_at,
  list_sort(list_filter([
    CASE WHEN {trimmed_length_sql('nome_loja')} > 80 THEN 'nome_loja_longo' END,
    CASE WHEN {trimmed_length_sql('cidade')} > 60 THEN 'cidade_longa' END,
    CASE WHEN {trimmed_length_sql('estado')} > 2 THEN 'estado_longo' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at_nulo' END], lambda x: x IS NOT NULL)) AS violacoes
FROM lojas
"""


# --- incremental extract --------------------------------------------------------------------

def rows_changed_since(tables: dict[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Key and stamp of every row stamped strictly after ``since`` (filter pushed to the scan)."""
    bound = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    parts = [
        tables[s.name].where(F.col("updated_at") > bound).select(
            F.lit(s.name).alias("tabela"), F.col(s.key).cast("bigint").alias("id"), "updated_at")
        for s in RETAIL_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def export_changed(rows: DataFrame, out_path: str, since: dt.datetime) -> DataFrame:
    """Write the extract and record the next watermark (largest exported stamp) beside it."""
    rows.write.mode("errorifexists").parquet(f"{out_path}/linhas")
    exported = rows.sparkSession.read.parquet(f"{out_path}/linhas")
    watermark = exported.agg(F.max("updated_at").alias("proxima_marca")).select(
        F.coalesce("proxima_marca", F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")).alias("proxima_marca"))
    watermark.write.mode("errorifexists").parquet(f"{out_path}/marca")
    return exported


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and stamps of rows changed after the watermark; the next watermark is written beside them."""
    tables = {s.name: read_table(spark, data_dir, s.name) for s in RETAIL_TABLES}
    return export_changed(rows_changed_since(tables, CHANGED_SINCE), new_work_path(spark, "changed_since"), CHANGED_SINCE)


CHANGED_SINCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS tabela, CAST({s.key} AS BIGINT) AS id, updated_at FROM {s.name} "
    "WHERE updated_at > TIMESTAMP '2025-08-01 00:00:00'"
    for s in RETAIL_TABLES
)
