"""Data-quality checks over the stored tables.

These restate the rules the operational database declares (keys, widths,
references) and the hygiene a data team watches (shared emails, duplicate
people, dense keys), as scans, partial aggregations and anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sql import email_key_sql, phone_key_sql, strip_space_sql, trimmed_length_sql
from ..functions.vocab import STATE_CODES
from ..functions.text import normalize_email, normalize_phone, strip_space, too_long
from ..operators.components import connected_components
from ..operators.keys import dense_index
from ..session import checkpointed
from ..sources.parquet import read_table
from ..spec import CUSTOMERS, LONG_RULE, ORDERS, STORES, TableSpec


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, data_dir, s.name) for s in (STORES, CUSTOMERS, ORDERS)}


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of one column; map-side distinct shrinks the shuffle."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


# --- constraint audit ---------------------------------------------------------------------

def integrity_counts(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...] = (STORES, CUSTOMERS, ORDERS)) -> DataFrame:
    """Rows breaking each declared rule, one row per (table, rule), zeros included."""
    parts = []
    for spec in specs:
        df = tables[spec.name]
        key = F.col(spec.key)
        # Rows whose key occurs more than once: group sizes above one, summed.
        repeated = (
            df.where(key.isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("linhas"))
            .select(F.lit(spec.name).alias("tabela"), F.lit("chave_repetida").alias("regra"), "linhas")
        )
        rules = [("chave_nula", key.isNull()), ("updated_at_nulo", F.col(spec.audit_column).isNull())]
        rules += [(LONG_RULE[c], too_long(c, w)) for c, w in spec.widths.items()]
        counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
        stacked = counts.select(
            F.lit(spec.name).alias("tabela"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("regra"), F.col(n).alias("linhas")) for n, _ in rules])).alias("r"),
        ).select("tabela", "r.regra", "r.linhas")
        parts += [stacked, repeated]
        for fk in spec.foreign_keys:
            rule = "cliente_inexistente" if fk.parent == "clientes" else "loja_inexistente"
            parent = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            # Count per referenced key first, so the anti-join sees one row per key.
            per_key = df.where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count(F.lit(1)).alias("n"))
            orphans = per_key.join(parent, fk.column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("linhas"))
            parts.append(orphans.select(F.lit(spec.name).alias("tabela"), F.lit(rule).alias("regra"), "linhas"))
    return reduce(DataFrame.unionByName, parts)


def verify_retail_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared rule of the three stored tables, zeros included."""
    return integrity_counts(_stored(spark, data_dir))


def _integrity_sql() -> str:
    parts = []
    for spec in (STORES, CUSTOMERS, ORDERS):
        t, k = spec.name, spec.key
        parts.append(f"SELECT '{t}' AS tabela, 'chave_nula' AS regra, count(*) FILTER (WHERE {k} IS NULL) AS linhas FROM {t}")
        parts.append(
            f"SELECT '{t}', 'chave_repetida', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        )
        parts.append(f"SELECT '{t}', 'updated_at_nulo', count(*) FILTER (WHERE updated_at IS NULL) FROM {t}")
        for c, w in spec.widths.items():
            parts.append(f"SELECT '{t}', '{LONG_RULE[c]}', count(*) FILTER (WHERE {trimmed_length_sql(c)} > {w}) FROM {t}")
    parts.append(
        "SELECT 'pedidos', 'cliente_inexistente', count(*) FROM pedidos p WHERE p.id_cliente IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = p.id_cliente)"
    )
    parts.append(
        "SELECT 'pedidos', 'loja_inexistente', count(*) FROM pedidos p WHERE p.id_loja IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM lojas l WHERE l.id_loja = p.id_loja)"
    )
    return "SELECT tabela, regra, CAST(linhas AS BIGINT) AS linhas FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


VERIFY_RETAIL_INTEGRITY_SQL = _integrity_sql()


# --- key ranges ---------------------------------------------------------------------------

def key_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    # Rows per key first (partial on every task), then one row per table.
    parts = [
        tables[s.name].groupBy(F.col(s.key).alias("k")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(s.name).alias("tabela"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("linhas"),
            F.count("k").alias("chaves"),
            F.min("k").cast("bigint").alias("menor_id"),
            F.max("k").cast("bigint").alias("maior_id"),
        )
        for s in (STORES, CUSTOMERS, ORDERS)
    ]
    return reduce(DataFrame.unionByName, parts)


def table_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and key range of each stored table."""
    return key_ranges(_stored(spark, data_dir))


TABLE_KEY_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS tabela, count(*) AS linhas, count(DISTINCT {s.key}) AS chaves, "
    f"CAST(min({s.key}) AS BIGINT) AS menor_id, CAST(max({s.key}) AS BIGINT) AS maior_id FROM {s.name}"
    for s in (STORES, CUSTOMERS, ORDERS)
)


# --- state codes --------------------------------------------------------------------------

def stores_with_invalid_state(lojas: DataFrame) -> DataFrame:
    code = F.upper(strip_space("estado"))
    return lojas.where(F.col("estado").isNotNull() & ~code.isin(*STATE_CODES)).select("id_loja", "estado")


def invalid_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose state code is not a federative-unit code after trimming and upper-casing."""
    return stores_with_invalid_state(read_table(spark, data_dir, "lojas"))


INVALID_STATE_CODES_SQL = (
    f"SELECT id_loja, estado FROM lojas WHERE estado IS NOT NULL AND upper({strip_space_sql('estado')}) NOT IN ("
    + ", ".join(f"'{c}'" for c in STATE_CODES)
    + ")"
)


# --- shared emails and duplicate people -------------------------------------------------------

def shared_emails(clientes: DataFrame) -> DataFrame:
    keyed = clientes.select(normalize_email("email").alias("email_normalizado"), "id_cliente").where(
        F.col("email_normalizado").isNotNull() & F.col("id_cliente").isNotNull()
    )
    # Distinct (email, customer) pairs first: the grouping by email then needs no distinct aggregate.
    return (
        keyed.distinct()
        .groupBy("email_normalizado")
        .agg(F.count(F.lit(1)).alias("clientes"), F.array_sort(F.collect_list("id_cliente")).alias("ids"))
        .where(F.col("clientes") > 1)
    )


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails held by several customers, with their sorted ids."""
    return shared_emails(read_table(spark, data_dir, "clientes"))


DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT e AS email_normalizado, count(DISTINCT id_cliente) AS clientes, list_sort(list(DISTINCT id_cliente)) AS ids
FROM (SELECT {email_key_sql('email')} AS e, id_cliente FROM clientes) WHERE e IS NOT NULL AND id_cliente IS NOT NULL
GROUP BY e HAVING count(DISTINCT id_cliente) > 1
"""


def _star_edges(keyed: DataFrame, link: str, node: str, slices: int = 256) -> DataFrame:
    """Connect the members of each group through their smallest ones.

    Every member is linked to the smallest of its slice of the group, and those to the
    smallest of all: one edge per member instead of every pair, and no task holds more
    than a slice of a very large group.
    """
    members = keyed.where(F.col(link).isNotNull()).select(link, node, F.pmod(F.xxhash64(node), F.lit(slices)).alias("_slice"))
    nearest = members.groupBy(link, "_slice").agg(F.min(node).alias("_near"))
    smallest = nearest.groupBy(link).agg(F.min("_near").alias("_root"))
    return members.join(nearest, [link, "_slice"]).select(F.col(node).alias("src"), F.col("_near").alias("dst")).union(
        nearest.join(smallest, link).select("_near", "_root"))


def duplicate_clusters(clientes: DataFrame) -> DataFrame:
    keyed = clientes.select(
        "id_cliente", normalize_email("email").alias("_email"), normalize_phone("telefone").alias("_phone")
    ).where(F.col("id_cliente").isNotNull())
    edges = _star_edges(keyed, "_email", "id_cliente").union(_star_edges(keyed, "_phone", "id_cliente"))
    labels = connected_components(edges.where(F.col("src") != F.col("dst")))
    # Written out, so that the join shuffles both sides and can split a very large group.
    sizes = checkpointed(labels.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho")))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id_cliente"), F.col("component").alias("grupo"), "tamanho"
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked by a shared email or phone, transitively, with their group and its size."""
    return duplicate_clusters(read_table(spark, data_dir, "clientes"))


# --- customers and stores without orders -----------------------------------------------------

def customers_without_orders(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    return clientes.select("id_cliente", "data_cadastro").join(_distinct_keys(pedidos, "id_cliente"), "id_cliente", "left_anti")


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers no order points at."""
    return customers_without_orders(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"))


INACTIVE_CUSTOMERS_SQL = """
SELECT c.id_cliente, c.data_cadastro FROM clientes c
WHERE NOT EXISTS (SELECT 1 FROM pedidos p WHERE p.id_cliente = c.id_cliente)
"""


def stores_no_orders(lojas: DataFrame, pedidos: DataFrame) -> DataFrame:
    return lojas.select("id_loja", "nome_loja").join(_distinct_keys(pedidos, "id_loja"), "id_loja", "left_anti")


def stores_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores no order points at."""
    return stores_no_orders(read_table(spark, data_dir, "lojas"), read_table(spark, data_dir, "pedidos"))


STORES_WITHOUT_ORDERS_SQL = """
SELECT l.id_loja, l.nome_loja FROM lojas l
WHERE NOT EXISTS (SELECT 1 FROM pedidos p WHERE p.id_loja = l.id_loja)
"""


# --- email domains and phones -------------------------------------------------------------

def email_domains(clientes: DataFrame) -> DataFrame:
    e = normalize_email("email")
    domain = F.when(e.contains("@"), F.nullif(F.substring_index(e, "@", -1), F.lit("")))
    return clientes.where(e.isNotNull()).groupBy(domain.alias("dominio")).agg(F.count(F.lit(1)).alias("clientes"))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per domain of their normalised email."""
    return email_domains(read_table(spark, data_dir, "clientes"))


EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH e AS (SELECT {email_key_sql('email')} AS e FROM clientes)
SELECT CASE WHEN contains(e, '@') THEN nullif(split_part(e, '@', -1), '') END AS dominio, count(*) AS clientes
FROM e WHERE e IS NOT NULL GROUP BY 1
"""


def phones_normalized(clientes: DataFrame) -> DataFrame:
    return clientes.where(F.col("telefone").isNotNull()).select(
        "id_cliente", "telefone", normalize_phone("telefone").alias("telefone_normalizado")
    )


def normalize_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer phone with its comparable digit string."""
    return phones_normalized(read_table(spark, data_dir, "clientes"))


NORMALIZE_CUSTOMER_PHONES_SQL = f"""
SELECT id_cliente, telefone, {phone_key_sql('telefone')} AS telefone_normalizado FROM clientes WHERE telefone IS NOT NULL
"""


# --- key gaps -----------------------------------------------------------------------------

def gaps_in_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Maximal runs of unused integers between the smallest and largest key.

    Keys are compared with their successor within stretches of about a million
    integers, which takes one shuffle of the keys; a second, small step compares
    the last key of each stretch with the first of the next one in use.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("k"), F.shiftright(F.col(key).cast("bigint"), 20).alias("stretch"))
    inner = keys.select("k", F.lead("k").over(Window.partitionBy("stretch").orderBy("k")).alias("following"))
    stretches = dense_index(keys.groupBy("stretch").agg(F.min("k").alias("low"), F.max("k").alias("high")), ["stretch"], "i")
    outer = stretches.select("i", F.col("high").alias("k")).join(
        stretches.select((F.col("i") - 1).alias("i"), F.col("low").alias("following")), "i").select("k", "following")
    return inner.union(outer).where(F.col("following") > F.col("k") + 1).select(
        F.lit(table).alias("tabela"), (F.col("k") + 1).alias("de"), (F.col("following") - 1).alias("ate"),
        (F.col("following") - F.col("k") - 1).alias("faltam"))


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of unused keys inside each stored table's key range."""
    tables = _stored(spark, data_dir)
    return reduce(DataFrame.unionByName, [gaps_in_keys(tables[s.name], s.key, s.name) for s in (STORES, CUSTOMERS, ORDERS)])


KEY_GAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS tabela, CAST(k + 1 AS BIGINT) AS de, CAST(nk - 1 AS BIGINT) AS ate, CAST(nk - k - 1 AS BIGINT) AS faltam
FROM (SELECT k, lead(k) OVER (ORDER BY k) AS nk FROM (SELECT DISTINCT {s.key} AS k FROM {s.name} WHERE {s.key} IS NOT NULL))
WHERE nk - k > 1"""
    for s in (STORES, CUSTOMERS, ORDERS)
)


# --- legacy keys against current keys --------------------------------------------------------

def key_collisions(legado: DataFrame, clientes: DataFrame, key: str = "id_cliente") -> DataFrame:
    both = legado.select(key, F.lit(1).alias("l"), F.lit(0).alias("a")).unionByName(
        clientes.select(key, F.lit(0).alias("l"), F.lit(1).alias("a"))
    )
    return (
        both.groupBy(key)
        .agg(F.sum("l").cast("bigint").alias("vezes_legado"), F.sum("a").cast("bigint").alias("vezes_atual"))
        .where(F.col(key).isNull() | (F.col("vezes_legado") + F.col("vezes_atual") > 1))
    )


def check_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy customer keys that are NULL or occur more than once with the current keys."""
    return key_collisions(read_table(spark, data_dir, "clientes_legado"), read_table(spark, data_dir, "clientes"))


CHECK_CUSTOMER_KEYS_SQL = """
SELECT id_cliente, CAST(sum(l) AS BIGINT) AS vezes_legado, CAST(sum(a) AS BIGINT) AS vezes_atual
FROM (SELECT id_cliente, 1 AS l, 0 AS a FROM clientes_legado UNION ALL SELECT id_cliente, 0, 1 FROM clientes)
GROUP BY id_cliente HAVING id_cliente IS NULL OR sum(l) + sum(a) > 1
"""


# --- stamp ages -----------------------------------------------------------------------------

def stamp_months(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and month of their last insert or update (NULL stamps a group of their own)."""
    parts = [
        tables[s.name].groupBy(F.trunc(F.col(s.audit_column).cast("date"), "month").alias("mes"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.lit(s.name).alias("tabela"), "mes", "linhas")
        for s in (STORES, CUSTOMERS, ORDERS)
    ]
    return reduce(DataFrame.unionByName, parts)


def stamp_age_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored table and month of their last insert or update."""
    return stamp_months(_stored(spark, data_dir))


STAMP_AGE_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS tabela, CAST(date_trunc('month', updated_at) AS DATE) AS mes, count(*) AS linhas FROM {s.name} GROUP BY 2"
    for s in (STORES, CUSTOMERS, ORDERS)
)
