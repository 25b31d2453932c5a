"""Load the three tables into new ones with the declared schema and dense keys.

Parents come first. What the schema refuses goes to quarantine, and with a refused parent every
row that names it. New keys follow the order of the old ones, so a second run over its own
tables refuses nothing and changes no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql import trimmed_length_sql
from ..functions.text import too_long
from ..operators.constraints import violations
from ..operators.keys import dense_index
from ..session import checkpointed, new_work_path
from ..sources.parquet import read_table
from ..sources.tables import TableStore, declare_table, ensure_table
from ..spec import CUSTOMERS, LONG_RULE, ORDERS, RETAIL_TABLES, STORES, TableSpec

RUN = "reconstrucao"
MISSING_RULE = {"clientes": "cliente_inexistente", "lojas": "loja_inexistente"}


def rebuild_table(rows: DataFrame, spec: TableSpec, store: TableStore, root: str) -> None:
    """Load one table. Its parents must have been loaded before, under the same ``root``.

    Writes the table, ``quarentena/<table>`` with the rules each refused row breaks, and
    ``chaves/<table>``: every taken row's old key (``id_antigo``) and new one.
    """
    if not ensure_table(store, spec):
        raise ValueError(f"{spec.name} exists already under {store.root}; choose a new folder")
    rules = [(LONG_RULE[c], too_long(c, w)) for c, w in spec.widths.items()]
    for fk in spec.foreign_keys:
        new = new_keys(store.spark, root, fk.parent).select(F.col("id_antigo").alias(fk.column), F.col(fk.parent_key).alias(f"_{fk.column}"))
        rows = rows.join(new, fk.column, "left")
        rules.append((MISSING_RULE[fk.parent], F.col(fk.column).isNotNull() & F.col(f"_{fk.column}").isNull()))
    checked = checkpointed(rows.withColumn("violacoes", violations(rules)))
    refused = F.size("violacoes") > 0
    checked.where(refused).select(*spec.columns, "violacoes").write.parquet(f"{root}/quarentena/{spec.name}")
    taken = dense_index(checked.where(~refused), [spec.key], "_novo", 1)
    taken.select(F.col(spec.key).alias("id_antigo"), F.col("_novo").alias(spec.key)).write.parquet(f"{root}/chaves/{spec.name}")
    renewed = {spec.key: F.col("_novo"), **{fk.column: F.col(f"_{fk.column}") for fk in spec.foreign_keys}}
    store.write_run(taken.select(*[renewed.get(c, F.col(c)).alias(c) for c in spec.columns]), spec, RUN)
    declare_table(store, spec)


def new_keys(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Old and new key of every row that the new table took."""
    return spark.read.parquet(f"{root}/chaves/{name}")


def rebuild_tables(tables: dict[str, DataFrame], root: str) -> TableStore:
    """Load stores, customers and orders, in this order, into new tables under ``root``."""
    store = TableStore(tables[ORDERS.name].sparkSession, f"{root}/db")
    for spec in RETAIL_TABLES:
        rebuild_table(tables[spec.name], spec, store, root)
    return store


def rebuild_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table after loading all three tables anew, with each order's old key."""
    root = new_work_path(spark, "rebuild_retail_tables")
    store = rebuild_tables({s.name: read_table(spark, data_dir, s.name) for s in RETAIL_TABLES}, root)
    columns = [ORDERS.key, "id_antigo", *[c for c in ORDERS.columns if c != ORDERS.key]]
    return store.read(ORDERS).join(new_keys(spark, root, ORDERS.name), ORDERS.key).select(*columns)


def _taken_sql(spec: TableSpec) -> str:
    fits = " AND ".join(f"coalesce({trimmed_length_sql(c)}, 0) <= {w}" for c, w in spec.widths.items())
    return f"SELECT {spec.key} AS antigo, row_number() OVER (ORDER BY {spec.key}) AS novo FROM {spec.name} WHERE {fits}"


REBUILD_RETAIL_TABLES_SQL = f"""
WITH l AS ({_taken_sql(STORES)}), c AS ({_taken_sql(CUSTOMERS)})
SELECT row_number() OVER (ORDER BY p.id_pedido) AS id_pedido, p.id_pedido AS id_antigo, c.novo AS id_cliente, l.novo AS id_loja,
       p.data_pedido, p.valor_total, p.status, p.updated_at
FROM pedidos p LEFT JOIN c ON c.antigo = p.id_cliente LEFT JOIN l ON l.antigo = p.id_loja
WHERE coalesce({trimmed_length_sql('p.status')}, 0) <= 20 AND (p.id_cliente IS NULL OR c.novo IS NOT NULL) AND (p.id_loja IS NULL OR l.novo IS NOT NULL)
"""
