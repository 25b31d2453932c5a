"""Jobs over whole customers: merge those stored twice, and mask them for test systems."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fake import person_name
from ..functions.mask import masked_email, masked_email_pattern, masked_phone
from ..functions.sql import email_key_sql, strip_space_sql
from ..functions.text import SPACE_CLASS, normalize_email, normalize_phone, strip_space
from ..functions.timeutil import stamp_literal
from ..session import checkpointed, new_work_path
from ..sources.parquet import read_table
from ..spec import CUSTOMERS, ORDERS

MERGE_NOW = dt.datetime(2025, 8, 5, 0, 0, 0, 456000)
MASK_SEED = 42
_WORD = f"[^{SPACE_CLASS[1:-1]}]+"
_PERSON = ["_email", "_primeiro", "_ultimo"]


# --- merging duplicates ---------------------------------------------------------------------

def find_duplicates(clientes: DataFrame) -> DataFrame:
    """(id_cliente, id_mantido, telefone, data_cadastro) for every customer stored more than once.

    Customers are one person when their emails are equal and their names begin and end with
    the same word, without regard to case and outer white space. ``id_mantido`` is the person's
    smallest id; phone and signup date are those of the smallest id that has one.
    """
    name = F.lower(strip_space("nome"))
    named = clientes.select(
        "id_cliente", "telefone", "data_cadastro", normalize_email("email").alias("_email"),
        F.regexp_extract(name, f"^{_WORD}", 0).alias("_primeiro"), F.regexp_extract(name, f"{_WORD}$", 0).alias("_ultimo"),
    ).where("_email IS NOT NULL AND _primeiro <> ''")
    first_with = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("id_cliente", c)))[c].alias(c)
    people = named.groupBy(*_PERSON).agg(
        F.min("id_cliente").alias("id_mantido"), F.max("id_cliente").alias("_ultimo_id"), first_with("telefone"), first_with("data_cadastro"))
    repeated = people.where("id_mantido < _ultimo_id").drop("_ultimo_id")
    return named.select("id_cliente", *_PERSON).join(repeated, _PERSON).drop(*_PERSON)


def merge_duplicates(clientes: DataFrame, pedidos: DataFrame, root: str, now: dt.datetime = MERGE_NOW) -> tuple[DataFrame, DataFrame]:
    """Write ``clientes``, ``pedidos`` and the map ``trocas`` (id_cliente, id_mantido) under ``root``, which must not exist yet.

    Rows that took another row in, and orders that changed their customer, are stamped ``now``.
    Returns the new customers and orders.
    """
    spark = clientes.sparkSession
    found = checkpointed(find_duplicates(clientes))
    found.where("id_cliente <> id_mantido").select("id_cliente", "id_mantido").write.parquet(f"{root}/trocas")
    replaced = spark.read.parquet(f"{root}/trocas")
    stay = found.where("id_cliente = id_mantido").select("id_cliente", *[F.col(c).alias(f"_{c}") for c in ("telefone", "data_cadastro")], F.lit(True).alias("_junta"))
    filled = {c: F.coalesce(c, f"_{c}").alias(c) for c in ("telefone", "data_cadastro")}
    stamp = lambda changed: F.when(changed, stamp_literal(now)).otherwise(F.col("updated_at")).alias("updated_at")
    clientes.join(replaced, "id_cliente", "left_anti").join(stay, "id_cliente", "left").select(
        *[filled.get(c, F.col(c)) for c in CUSTOMERS.columns if c != "updated_at"], stamp(F.col("_junta"))).write.parquet(f"{root}/clientes")
    moved = F.col("id_mantido")
    pedidos.join(replaced, "id_cliente", "left").withColumn("id_cliente", F.coalesce(moved, "id_cliente")).withColumn(
        "updated_at", stamp(moved.isNotNull())).select(*ORDERS.columns).write.parquet(f"{root}/pedidos")
    return spark.read.parquet(f"{root}/clientes"), spark.read.parquet(f"{root}/pedidos")


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers after merging those stored more than once, with the orders that now name each."""
    root = f"{new_work_path(spark, 'merge_duplicate_customers')}"
    clientes, pedidos = merge_duplicates(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"), root)
    orders = pedidos.where("id_cliente IS NOT NULL").groupBy("id_cliente").agg(F.count(F.lit(1)).alias("pedidos"))
    return clientes.join(orders, "id_cliente", "left").select(*CUSTOMERS.columns, F.coalesce("pedidos", F.lit(0)).cast("bigint").alias("pedidos"))


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH n AS (SELECT *, {email_key_sql()} AS e, lower({strip_space_sql('nome')}) AS nm FROM clientes),
k AS (SELECT *, CASE WHEN e IS NULL OR coalesce(nm, '') = '' THEN 'id ' || id_cliente
                     ELSE 'p ' || e || chr(1) || regexp_extract(nm, '^{_WORD}') || chr(1) || regexp_extract(nm, '{_WORD}$') END AS pessoa FROM n),
p AS (SELECT pessoa, min(id_cliente) AS fica, count(*) AS vezes, arg_min(telefone, id_cliente) FILTER (telefone IS NOT NULL) AS t,
             arg_min(data_cadastro, id_cliente) FILTER (data_cadastro IS NOT NULL) AS d FROM k GROUP BY pessoa),
o AS (SELECT p.fica, count(*) AS pedidos FROM pedidos o JOIN k ON k.id_cliente = o.id_cliente JOIN p ON p.pessoa = k.pessoa GROUP BY 1)
SELECT k.id_cliente, k.nome, k.email, coalesce(k.telefone, p.t) AS telefone, coalesce(k.data_cadastro, p.d) AS data_cadastro,
       CASE WHEN p.vezes > 1 THEN TIMESTAMP '2025-08-05 00:00:00.456' ELSE k.updated_at END AS updated_at, coalesce(o.pedidos, 0) AS pedidos
FROM k JOIN p ON p.fica = k.id_cliente LEFT JOIN o ON o.fica = k.id_cliente
"""


# --- masking --------------------------------------------------------------------------------

def mask(clientes: DataFrame, seed: int = MASK_SEED) -> DataFrame:
    """Customers with invented names, emails and phones; contacts are shared exactly where they were.

    The same seed gives the same replacements. No table of old and new values exists: a new
    contact is worked out from the old one and the seed, so keep the seed secret.
    """
    # Normalised once, in columns of their own: the replacements refer to them many times.
    known = clientes.withColumn("_email", F.lower(strip_space("email"))).withColumn("_telefone", normalize_phone("telefone"))
    # Only an email that looks masked can equal a new one, which takes an earlier run's output with the same seed.
    masked_before = known.select(F.col("_email").alias("email")).where(F.col("email").rlike(masked_email_pattern()))
    for salt in count():
        email = masked_email(seed, str(salt), F.col("_email"))
        if masked_before.isEmpty() or known.select(email.alias("email")).join(masked_before, "email", "left_semi").isEmpty():
            break
    name = person_name(seed, "mascara.nome", F.col("id_cliente"))
    # Who would keep their name gets one more word.
    other = F.when(F.lower(strip_space("nome")) == F.lower(name), F.concat(name, F.lit(" Neto"))).otherwise(name)
    return known.select(
        "id_cliente", F.when(F.col("nome").isNotNull(), other).alias("nome"), email.alias("email"),
        masked_phone(seed, F.col("telefone"), F.col("_telefone")).alias("telefone"), "data_cadastro", "updated_at")


def mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the customers for test systems, without their names, emails and phones."""
    return mask(read_table(spark, data_dir, "clientes"))
