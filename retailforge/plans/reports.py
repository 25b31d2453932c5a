"""Sales reports over the stored orders, stores and customers.

Every report aggregates orders before joining them to a dimension, so the join
sees one row per group instead of one row per order, and the aggregation is
partial on the map side (a hot store or customer adds no shuffle volume).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sql import status_key_sql, strip_space_sql
from ..functions.text import is_paid, status_key, strip_space
from ..sources.parquet import read_table

AS_OF = dt.date(2025, 8, 4)

# Target share of each generated status.
STATUS_WEIGHTS = {"pago": 0.8, "cancelado": 0.1, "pendente": 0.1}

_SK = status_key_sql("status")


def _paid_amount(amount_col: str = "valor_total"):
    return F.when(is_paid(), F.col(amount_col))


# --- revenue per store and status ---------------------------------------------------------

def store_status_revenue(pedidos: DataFrame) -> DataFrame:
    """Order count and amount sum per (store, status key)."""
    return (
        pedidos.select("id_loja", status_key().alias("status"), "valor_total")
        .groupBy("id_loja", "status")
        .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("valor_total").cast("decimal(20,2)").alias("receita"))
    )


def revenue_by_store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per (store, status key)."""
    return store_status_revenue(read_table(spark, data_dir, "pedidos"))


REVENUE_BY_STORE_STATUS_SQL = f"""
SELECT id_loja, {_SK} AS status, count(*) AS pedidos, CAST(sum(valor_total) AS DECIMAL(20,2)) AS receita
FROM pedidos GROUP BY 1, 2
"""


# --- paid revenue per state and month -----------------------------------------------------

def state_month_revenue(pedidos: DataFrame, lojas: DataFrame) -> DataFrame:
    per_store = (
        pedidos.where(is_paid() & F.col("data_pedido").isNotNull())
        .groupBy("id_loja", F.trunc("data_pedido", "month").alias("mes"))
        .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("valor_total").alias("receita"))
    )
    states = lojas.select("id_loja", F.upper(strip_space("estado")).alias("estado"))
    return (
        per_store.join(states, "id_loja", "left")
        .groupBy("estado", "mes")
        .agg(F.sum("pedidos").cast("bigint").alias("pedidos"), F.sum("receita").cast("decimal(20,2)").alias("receita"))
    )


def revenue_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders and revenue per store state and month of order."""
    return state_month_revenue(read_table(spark, data_dir, "pedidos"), read_table(spark, data_dir, "lojas"))


REVENUE_BY_STATE_MONTH_SQL = f"""
SELECT upper({strip_space_sql('l.estado')}) AS estado, CAST(date_trunc('month', p.data_pedido) AS DATE) AS mes,
       count(*) AS pedidos, CAST(sum(p.valor_total) AS DECIMAL(20,2)) AS receita
FROM pedidos p LEFT JOIN lojas l ON p.id_loja = l.id_loja
WHERE {status_key_sql('p.status')} = 'pago' AND p.data_pedido IS NOT NULL
GROUP BY 1, 2
"""


# --- per-day totals -------------------------------------------------------------------------

def order_totals_by_day(pedidos: DataFrame) -> DataFrame:
    key = status_key()
    return (
        pedidos.where(F.col("data_pedido").isNotNull())
        .groupBy("data_pedido")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.count(F.when(key == "pago", 1)).alias("pagos"),
            F.count(F.when(key == "cancelado", 1)).alias("cancelados"),
            F.count(F.when(key == "pendente", 1)).alias("pendentes"),
            F.coalesce(F.sum(_paid_amount()), F.lit(0)).cast("decimal(20,2)").alias("receita_paga"),
        )
    )


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: all orders, orders per status and paid revenue."""
    return order_totals_by_day(read_table(spark, data_dir, "pedidos"))


DAILY_ORDER_TOTALS_SQL = f"""
SELECT data_pedido, count(*) AS pedidos,
       count(*) FILTER (WHERE {_SK} = 'pago') AS pagos,
       count(*) FILTER (WHERE {_SK} = 'cancelado') AS cancelados,
       count(*) FILTER (WHERE {_SK} = 'pendente') AS pendentes,
       CAST(coalesce(sum(valor_total) FILTER (WHERE {_SK} = 'pago'), 0) AS DECIMAL(20,2)) AS receita_paga
FROM pedidos WHERE data_pedido IS NOT NULL GROUP BY 1
"""


# --- top stores -----------------------------------------------------------------------------

def top_stores(pedidos: DataFrame, lojas: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest paid revenue; a top-k, so only k rows reach the join."""
    ranked = (
        pedidos.where(is_paid() & F.col("id_loja").isNotNull())
        .groupBy("id_loja")
        .agg(F.sum(F.coalesce(F.col("valor_total"), F.lit(0))).cast("decimal(20,2)").alias("receita"))
        .orderBy(F.col("receita").desc(), F.col("id_loja").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("receita").desc(), F.col("id_loja").asc())
    names = lojas.select("id_loja", "nome_loja")
    return (
        ranked.join(names, "id_loja", "left")
        .select(F.row_number().over(order).cast("int").alias("posicao"), "id_loja", "nome_loja", "receita")
    )


def top_stores_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the highest paid revenue, with their names."""
    return top_stores(read_table(spark, data_dir, "pedidos"), read_table(spark, data_dir, "lojas"))


TOP_STORES_BY_REVENUE_SQL = f"""
WITH r AS (
  SELECT id_loja, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita
  FROM pedidos WHERE {_SK} = 'pago' AND id_loja IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY receita DESC, id_loja) AS INT) AS posicao, id_loja, receita FROM r
)
SELECT posicao, ranked.id_loja, l.nome_loja, receita
FROM ranked LEFT JOIN lojas l ON ranked.id_loja = l.id_loja WHERE posicao <= 10
"""


# --- per-customer summary -------------------------------------------------------------------

def customer_summary(pedidos: DataFrame) -> DataFrame:
    paid = is_paid()
    return (
        pedidos.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.count(F.when(paid, 1)).alias("pagos"),
            F.coalesce(F.sum(_paid_amount()), F.lit(0)).cast("decimal(20,2)").alias("receita_paga"),
            F.min("data_pedido").alias("primeiro_pedido"),
            F.max("data_pedido").alias("ultimo_pedido"),
        )
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, paid orders, paid revenue, first and last order dates."""
    return customer_summary(read_table(spark, data_dir, "pedidos"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT id_cliente, count(*) AS pedidos, count(*) FILTER (WHERE {_SK} = 'pago') AS pagos,
       CAST(coalesce(sum(valor_total) FILTER (WHERE {_SK} = 'pago'), 0) AS DECIMAL(20,2)) AS receita_paga,
       min(data_pedido) AS primeiro_pedido, max(data_pedido) AS ultimo_pedido
FROM pedidos WHERE id_cliente IS NOT NULL GROUP BY 1
"""


# --- orders dated before signup -------------------------------------------------------------

def orders_dated_before_signup(pedidos: DataFrame, clientes: DataFrame) -> DataFrame:
    orders = pedidos.where(F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull()).select(
        "id_pedido", "id_cliente", "data_pedido"
    )
    signups = clientes.where(F.col("data_cadastro").isNotNull()).select("id_cliente", "data_cadastro")
    return (
        orders.join(signups, "id_cliente")
        .where(F.col("data_pedido") < F.col("data_cadastro"))
        .select(
            "id_pedido", "id_cliente", "data_pedido", "data_cadastro",
            F.datediff("data_cadastro", "data_pedido").cast("int").alias("dias_antes"),
        )
    )


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated before their customer's signup, with the number of days."""
    return orders_dated_before_signup(read_table(spark, data_dir, "pedidos"), read_table(spark, data_dir, "clientes"))


ORDERS_BEFORE_SIGNUP_SQL = """
SELECT p.id_pedido, p.id_cliente, p.data_pedido, c.data_cadastro,
       CAST(c.data_cadastro - p.data_pedido AS INTEGER) AS dias_antes
FROM pedidos p JOIN clientes c ON p.id_cliente = c.id_cliente
WHERE p.data_pedido < c.data_cadastro
"""


# --- status shares against the generator's weights -----------------------------------------

def status_shares(pedidos: DataFrame, weights: dict[str, float] = STATUS_WEIGHTS, tolerance: float = 0.01) -> DataFrame:
    counts = pedidos.groupBy(status_key().alias("status")).agg(F.count(F.lit(1)).alias("linhas"))
    # One row per status key: the total is a window over a handful of rows.
    total = F.sum("linhas").over(Window.partitionBy())
    target = F.lit(0.0)
    for status, weight in weights.items():
        target = F.when(F.col("status") == status, F.lit(float(weight))).otherwise(target)
    return (
        counts.withColumn("parcela", (F.col("linhas") / total).cast("double"))
        .withColumn("alvo", target)
        .withColumn("dentro", F.abs(F.col("parcela") - F.col("alvo")) <= F.lit(tolerance))
        .select("status", "linhas", "parcela", "alvo", "dentro")
    )


def status_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status key's share of orders against the generator's target weight."""
    return status_shares(read_table(spark, data_dir, "pedidos"))


STATUS_SHARE_CHECK_SQL = f"""
WITH c AS (SELECT {_SK} AS status, count(*) AS linhas FROM pedidos GROUP BY 1),
s AS (SELECT status, linhas, linhas / sum(linhas) OVER () AS parcela,
             CASE status WHEN 'pago' THEN 0.8 WHEN 'cancelado' THEN 0.1 WHEN 'pendente' THEN 0.1 ELSE 0.0 END AS alvo
      FROM c)
SELECT status, linhas, CAST(parcela AS DOUBLE) AS parcela, CAST(alvo AS DOUBLE) AS alvo,
       abs(parcela - alvo) <= 0.01 AS dentro FROM s
"""


# --- amount profile per status ------------------------------------------------------------

def amount_profile_by_status(pedidos: DataFrame) -> DataFrame:
    return (
        pedidos.groupBy(status_key().alias("status"))
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count("valor_total").alias("com_valor"),
            F.min("valor_total").alias("minimo"),
            F.max("valor_total").alias("maximo"),
            F.sum("valor_total").cast("decimal(20,2)").alias("soma"),
            F.avg(F.col("valor_total").cast("double")).alias("media"),
        )
    )


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status key: rows, amounts present, minimum, maximum, sum and mean."""
    return amount_profile_by_status(read_table(spark, data_dir, "pedidos"))


AMOUNT_PROFILE_SQL = f"""
SELECT {_SK} AS status, count(*) AS linhas, count(valor_total) AS com_valor,
       min(valor_total) AS minimo, max(valor_total) AS maximo,
       CAST(sum(valor_total) AS DECIMAL(20,2)) AS soma, avg(CAST(valor_total AS DOUBLE)) AS media
FROM pedidos GROUP BY 1
"""


# --- trailing seven-day revenue per store -------------------------------------------------

def store_daily_revenue_7day(pedidos: DataFrame) -> DataFrame:
    """Daily paid revenue per store and its trailing 7-day sum.

    Orders are first reduced to one row per (store, day); the window then runs
    over at most one row per calendar day for each store, however many orders a
    busy store takes.
    """
    daily = (
        pedidos.where(is_paid() & F.col("id_loja").isNotNull() & F.col("data_pedido").isNotNull())
        .groupBy("id_loja", F.col("data_pedido").alias("dia"))
        .agg(F.sum(F.coalesce(F.col("valor_total"), F.lit(0))).cast("decimal(20,2)").alias("receita_dia"))
    )
    day_number = F.unix_date("dia")
    trailing = Window.partitionBy("id_loja").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "id_loja", "dia", "receita_dia", F.sum("receita_dia").over(trailing).cast("decimal(20,2)").alias("receita_7d")
    )


def store_revenue_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid revenue per store with its trailing seven-day total."""
    return store_daily_revenue_7day(read_table(spark, data_dir, "pedidos"))


STORE_REVENUE_7DAY_SQL = f"""
WITH d AS (
  SELECT id_loja, data_pedido AS dia, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita_dia
  FROM pedidos WHERE {_SK} = 'pago' AND id_loja IS NOT NULL AND data_pedido IS NOT NULL GROUP BY 1, 2
)
SELECT id_loja, dia, receita_dia,
       CAST(sum(receita_dia) OVER (PARTITION BY id_loja ORDER BY dia
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS receita_7d
FROM d
"""


# --- monthly active customers -------------------------------------------------------------

def active_customers_by_month(pedidos: DataFrame) -> DataFrame:
    # Two phases instead of a distinct aggregate: (month, customer) pairs first, then months.
    pairs = (
        pedidos.where(F.col("data_pedido").isNotNull())
        .groupBy(F.trunc("data_pedido", "month").alias("mes"), "id_cliente")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("mes").agg(
        F.sum("n").cast("bigint").alias("pedidos"), F.count("id_cliente").alias("clientes_ativos")
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: orders and distinct customers who ordered."""
    return active_customers_by_month(read_table(spark, data_dir, "pedidos"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', data_pedido) AS DATE) AS mes, count(*) AS pedidos,
       count(DISTINCT id_cliente) AS clientes_ativos
FROM pedidos WHERE data_pedido IS NOT NULL GROUP BY 1
"""


# --- cancellation rate --------------------------------------------------------------------

def cancellation_rate(pedidos: DataFrame) -> DataFrame:
    return (
        pedidos.where(F.col("data_pedido").isNotNull())
        .groupBy(F.trunc("data_pedido", "month").alias("mes"))
        .agg(F.count(F.lit(1)).alias("pedidos"), F.count(F.when(status_key() == "cancelado", 1)).alias("cancelados"))
        .withColumn("taxa", (F.col("cancelados") / F.col("pedidos")).cast("double"))
    )


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: orders, cancelled orders and their share."""
    return cancellation_rate(read_table(spark, data_dir, "pedidos"))


CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', data_pedido) AS DATE) AS mes, count(*) AS pedidos,
       count(*) FILTER (WHERE {_SK} = 'cancelado') AS cancelados,
       CAST(count(*) FILTER (WHERE {_SK} = 'cancelado') AS DOUBLE) / count(*) AS taxa
FROM pedidos WHERE data_pedido IS NOT NULL GROUP BY 1
"""


# --- amount histogram ---------------------------------------------------------------------

def amount_buckets(pedidos: DataFrame, width: int = 100) -> DataFrame:
    bucket = (F.floor(F.col("valor_total") / F.lit(width)) * F.lit(width)).cast("bigint")
    counts = (
        pedidos.where(F.col("valor_total").isNotNull())
        .groupBy(bucket.alias("faixa"))
        .agg(F.count(F.lit(1)).alias("pedidos"))
    )
    return counts.withColumn("parcela", (F.col("pedidos") / F.sum("pedidos").over(Window.partitionBy())).cast("double"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per amount bucket of 100 and the bucket's share."""
    return amount_buckets(read_table(spark, data_dir, "pedidos"))


AMOUNT_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(floor(valor_total / 100) * 100 AS BIGINT) AS faixa, count(*) AS pedidos
           FROM pedidos WHERE valor_total IS NOT NULL GROUP BY 1)
SELECT faixa, pedidos, CAST(pedidos AS DOUBLE) / sum(pedidos) OVER () AS parcela FROM b
"""


# --- recency, frequency, value ------------------------------------------------------------

def rfm(clientes: DataFrame, pedidos: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    per_customer = (
        pedidos.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.max("data_pedido").alias("ultimo"),
            F.count(F.lit(1)).alias("frequencia"),
            F.sum(_paid_amount()).alias("valor"),
        )
    )
    return clientes.select("id_cliente").join(per_customer, "id_cliente", "left").select(
        "id_cliente",
        F.datediff(F.lit(as_of), F.col("ultimo")).cast("int").alias("recencia_dias"),
        F.coalesce(F.col("frequencia"), F.lit(0)).cast("bigint").alias("frequencia"),
        F.coalesce(F.col("valor"), F.lit(0)).cast("decimal(20,2)").alias("valor"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: days since the last order, number of orders and paid revenue."""
    return rfm(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"))


CUSTOMER_RFM_SQL = f"""
WITH p AS (
  SELECT id_cliente, max(data_pedido) AS ultimo, count(*) AS frequencia,
         sum(valor_total) FILTER (WHERE {_SK} = 'pago') AS valor
  FROM pedidos WHERE id_cliente IS NOT NULL GROUP BY 1
)
SELECT c.id_cliente, CAST(DATE '2025-08-04' - p.ultimo AS INTEGER) AS recencia_dias,
       CAST(coalesce(p.frequencia, 0) AS BIGINT) AS frequencia,
       CAST(coalesce(p.valor, 0) AS DECIMAL(20,2)) AS valor
FROM clientes c LEFT JOIN p ON c.id_cliente = p.id_cliente
"""


# --- signup cohorts -----------------------------------------------------------------------

def signup_cohorts(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    customers = clientes.where(F.col("data_cadastro").isNotNull()).select(
        "id_cliente", F.trunc("data_cadastro", "month").alias("coorte")
    )
    orders = pedidos.where(F.col("data_pedido").isNotNull() & F.col("id_cliente").isNotNull()).select(
        "id_cliente", F.trunc("data_pedido", "month").alias("mes_pedido")
    )
    months = (
        (F.year("mes_pedido") - F.year("coorte")) * 12 + (F.month("mes_pedido") - F.month("coorte"))
    ).cast("int")
    # Pre-aggregate per (customer, order month) so the join carries one row per active month.
    per_month = orders.groupBy("id_cliente", "mes_pedido").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_month.join(customers, "id_cliente")
        .groupBy("coorte", months.alias("meses"))
        .agg(F.count(F.lit(1)).alias("clientes"), F.sum("n").cast("bigint").alias("pedidos"))
    )


def customer_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup-month cohort and months since signup: customers ordering and their orders."""
    return signup_cohorts(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"))


CUSTOMER_SIGNUP_COHORTS_SQL = """
SELECT CAST(date_trunc('month', c.data_cadastro) AS DATE) AS coorte,
       CAST((year(p.data_pedido) - year(c.data_cadastro)) * 12 + (month(p.data_pedido) - month(c.data_cadastro)) AS INTEGER) AS meses,
       count(DISTINCT c.id_cliente) AS clientes, count(*) AS pedidos
FROM clientes c JOIN pedidos p ON p.id_cliente = c.id_cliente
WHERE c.data_cadastro IS NOT NULL AND p.data_pedido IS NOT NULL
GROUP BY 1, 2
"""


# --- delay from signup to first order ------------------------------------------------------

def signup_to_first_order(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Days from signup to a customer's first dated order (negative when the order came first)."""
    first = (
        pedidos.where(F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull())
        .groupBy("id_cliente")
        .agg(F.min("data_pedido").alias("primeiro_pedido"))
    )
    return (
        clientes.where(F.col("data_cadastro").isNotNull())
        .select("id_cliente", "data_cadastro")
        .join(first, "id_cliente")
        .withColumn("dias", F.datediff("primeiro_pedido", "data_cadastro").cast("int"))
    )


def first_order_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: signup date, first order date and the days between them."""
    return signup_to_first_order(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"))


FIRST_ORDER_DELAY_SQL = """
SELECT c.id_cliente, c.data_cadastro, f.primeiro_pedido, CAST(f.primeiro_pedido - c.data_cadastro AS INTEGER) AS dias
FROM clientes c JOIN (SELECT id_cliente, min(data_pedido) AS primeiro_pedido FROM pedidos
                      WHERE id_cliente IS NOT NULL AND data_pedido IS NOT NULL GROUP BY 1) f ON f.id_cliente = c.id_cliente
WHERE c.data_cadastro IS NOT NULL
"""


# --- orders per customer --------------------------------------------------------------------

def orders_per_customer(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    """How many customers have 0, 1, 2, ... orders (customers without orders included)."""
    counts = pedidos.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(F.count(F.lit(1)).alias("n"))
    per_customer = clientes.select("id_cliente").join(counts, "id_cliente", "left")
    return per_customer.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pedidos")).agg(
        F.count(F.lit(1)).alias("clientes")
    )


def orders_per_customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers have 0, 1, 2, ... orders."""
    return orders_per_customer(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "pedidos"))


ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS pedidos, count(*) AS clientes
FROM clientes c LEFT JOIN (SELECT id_cliente, count(*) AS n FROM pedidos WHERE id_cliente IS NOT NULL GROUP BY 1) p
  ON p.id_cliente = c.id_cliente
GROUP BY 1
"""


# --- customer value -------------------------------------------------------------------------

def lifetime_value(pedidos: DataFrame, as_of: dt.date = AS_OF, horizon: int = 12) -> DataFrame:
    """Paid revenue per customer and active month, and the revenue of the next ``horizon`` months at an unchanged pace.

    The pace is measured from the month of the first paid order to that of ``as_of``,
    or of the last paid order if that is later. NULL amounts count as 0.
    """
    month = F.year("data_pedido") * 12 + F.month("data_pedido")
    monthly = (
        pedidos.where(is_paid() & F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull())
        .groupBy("id_cliente", month.alias("mes"))
        .agg(F.coalesce(F.sum("valor_total"), F.lit(0)).alias("receita"))
    )
    value = monthly.groupBy("id_cliente").agg(
        F.sum("receita").cast("decimal(20,2)").alias("receita_paga"), F.count(F.lit(1)).cast("int").alias("meses_ativos"),
        (F.greatest(F.max("mes"), F.lit(as_of.year * 12 + as_of.month)) - F.min("mes") + 1).cast("int").alias("meses_observados"),
    )
    revenue = F.col("receita_paga").cast("double")
    return value.select(
        "id_cliente", "receita_paga", "meses_ativos", (revenue / F.col("meses_ativos")).alias("receita_por_mes_ativo"),
        "meses_observados", (horizon * revenue / F.col("meses_observados")).alias("valor_projetado"),
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per active month and the value projected for the next twelve months, per customer."""
    return lifetime_value(read_table(spark, data_dir, "pedidos"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH p AS (
  SELECT id_cliente, CAST(coalesce(sum(valor_total), 0) AS DECIMAL(20,2)) AS receita_paga,
         CAST(count(DISTINCT date_trunc('month', data_pedido)) AS INTEGER) AS meses_ativos,
         CAST(greatest(max(year(data_pedido) * 12 + month(data_pedido)), 2025 * 12 + 8) - min(year(data_pedido) * 12 + month(data_pedido)) + 1 AS INTEGER) AS meses_observados
  FROM pedidos WHERE {_SK} = 'pago' AND id_cliente IS NOT NULL AND data_pedido IS NOT NULL GROUP BY 1
)
SELECT id_cliente, receita_paga, meses_ativos, CAST(receita_paga AS DOUBLE) / meses_ativos AS receita_por_mes_ativo,
       meses_observados, 12 * CAST(receita_paga AS DOUBLE) / meses_observados AS valor_projetado
FROM p
"""


# --- unusual amounts ------------------------------------------------------------------------

def amount_outliers(pedidos: DataFrame) -> DataFrame:
    """Paid orders outside 1.5 interquartile ranges around the quartiles of their store and month.

    Orders are first counted per store, month and amount. Quartiles and the test need
    only these counts; the orders themselves are then looked up by all three columns,
    so a store with a large share of all orders stays spread.
    """
    paid = pedidos.where(is_paid() & F.col("id_loja").isNotNull() & F.col("data_pedido").isNotNull() & F.col("valor_total").isNotNull()).select(
        "id_pedido", "id_loja", F.trunc("data_pedido", "month").alias("mes"), "valor_total")
    counts = paid.groupBy("id_loja", "mes", "valor_total").agg(F.count(F.lit(1)).alias("n"))
    quartiles = counts.groupBy("id_loja", "mes").agg(F.percentile("valor_total", [0.25, 0.75], F.col("n")).alias("q"))
    # Quartiles of cents lie on quarters of a cent, so four decimals hold them exactly.
    low, high = (F.round(F.col("q")[i], 4).cast("decimal(14,4)") for i in (0, 1))
    fence = (high - low) * F.lit("1.5").cast("decimal(2,1)")
    limits = quartiles.select("id_loja", "mes", (low - fence).cast("decimal(16,5)").alias("limite_inferior"),
                              (high + fence).cast("decimal(16,5)").alias("limite_superior"))
    unusual = counts.drop("n").join(limits, ["id_loja", "mes"]).where("valor_total < limite_inferior OR valor_total > limite_superior")
    return paid.join(unusual, ["id_loja", "mes", "valor_total"]).select(
        "id_pedido", "id_loja", "mes", "valor_total", "limite_inferior", "limite_superior")


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders whose amount is unusual for their store and month, with the limits."""
    return amount_outliers(read_table(spark, data_dir, "pedidos"))


ORDER_AMOUNT_OUTLIERS_SQL = f"""
WITH p AS (
  SELECT id_pedido, id_loja, CAST(date_trunc('month', data_pedido) AS DATE) AS mes, valor_total FROM pedidos
  WHERE {_SK} = 'pago' AND id_loja IS NOT NULL AND data_pedido IS NOT NULL AND valor_total IS NOT NULL
),
q AS (
  SELECT id_loja, mes, CAST(round(quantile_cont(CAST(valor_total AS DOUBLE), 0.25), 4) AS DECIMAL(14,4)) AS q1,
         CAST(round(quantile_cont(CAST(valor_total AS DOUBLE), 0.75), 4) AS DECIMAL(14,4)) AS q3
  FROM p GROUP BY 1, 2
),
l AS (SELECT id_loja, mes, CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(16,5)) AS limite_inferior, CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(16,5)) AS limite_superior FROM q)
SELECT p.id_pedido, p.id_loja, p.mes, p.valor_total, l.limite_inferior, l.limite_superior
FROM p JOIN l ON l.id_loja = p.id_loja AND l.mes = p.mes
WHERE p.valor_total < l.limite_inferior OR p.valor_total > l.limite_superior
"""
