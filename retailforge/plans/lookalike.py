"""Invented orders that are spread like the stored ones, for demonstrations.

Each invented order takes over the cell of a stored one: its store, status, month and amount in
steps of 100. So every cell keeps its share, and with it all that stores, statuses, months and
amounts have to do with one another. Customer, day and exact amount are drawn anew.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import draw
from ..functions.timeutil import month_start, stamp_literal
from ..operators.keys import dense_index_counted, sample_foreign_key
from ..session import checkpointed
from ..sources.parquet import read_table
from ..spec import ORDERS
from .generate import GEN_NOW, SEED

STEP = 100
ATTEMPTS = 30
_COMPARED = ["id_cliente", "id_loja", "data_pedido", "valor_total"]


def order_cells(pedidos: DataFrame, lojas: DataFrame) -> DataFrame:
    """The cell of each order whose store is stored or null."""
    stores = lojas.select("id_loja")
    known = pedidos.where("id_loja IS NULL").unionByName(pedidos.join(stores, "id_loja", "left_semi").select(*pedidos.columns))
    return known.select("id_loja", "status", month_start("data_pedido").alias("_mes"), F.floor(F.col("valor_total") / STEP).alias("_faixa"),
                        F.col("id_cliente").isNull().alias("_anonimo"))


def _spread(i, total: int, seed: int):
    """Position i among ``total``, in a fixed disorder: neighbouring orders come from distant cells."""
    step = next(s for s in range(int(total * 0.618) + 1, 2 * total + 2) if gcd(s, total) == 1)
    return ((i.cast("decimal(38,0)") * step + seed) % total).cast("long")


def lookalike_orders(pedidos: DataFrame, clientes: DataFrame, lojas: DataFrame, seed: int = SEED, now: dt.datetime = GEN_NOW) -> DataFrame:
    """As many invented orders as ``pedidos`` holds, keyed from its largest key on.

    None equals a stored order in customer, store, date and amount together: those that would
    are drawn again. The same seed and tables give the same orders. Orders that name an absent
    store lend their cells to nobody; the other cells fill their places in equal shares.
    """
    spark = pedidos.sparkSession
    total, top, first_day, last_day = pedidos.agg(F.count(F.lit(1)), F.max("id_pedido"), F.min("data_pedido"), F.max("data_pedido")).first()
    if not total:
        return spark.createDataFrame([], ORDERS.schema)
    order = ["id_loja", "status", "_mes", "_faixa", "_anonimo"]
    cells, n = dense_index_counted(order_cells(pedidos, lojas), order, "_celula")
    if not n:
        raise ValueError("no stored order names a stored store or none; there is nothing to follow")
    numbers = spark.range(total).select((F.col("id") + top + 1).alias("id_pedido"), F.floor(_spread(F.col("id"), total, seed) * F.lit(n).cast("decimal(38,0)") / total).cast("long").alias("_celula"))
    waiting, done = checkpointed(numbers.join(cells, "_celula").drop("_celula")), []
    stored = pedidos.select(*[F.col(c).alias(f"_{c}") for c in _COMPARED])
    for attempt in range(ATTEMPTS):
        rows = checkpointed(_draw(waiting, clientes, seed, attempt, first_day, last_day))
        taken = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _COMPARED])
        clashes = checkpointed(rows.join(stored, taken, "left_semi").select("id_pedido"))
        if clashes.isEmpty():
            done.append(rows)
            return reduce(DataFrame.unionByName, done).withColumn("updated_at", stamp_literal(now)).select(*ORDERS.columns)
        done.append(rows.join(clashes, "id_pedido", "left_anti"))
        waiting = waiting.join(clashes, "id_pedido", "left_semi")
    raise ValueError(f"some orders still equal stored ones after {ATTEMPTS} draws; there are too few customers, days and amounts")


def _draw(cells: DataFrame, clientes: DataFrame, seed: int, attempt: int, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Fill cells with a customer, a day of the month and an amount of the step. Only the first attempt leaves customers null."""
    key, tag = F.col("id_pedido"), f"semelhantes.{attempt}"
    drawn = sample_foreign_key(cells, clientes.select("id_cliente"), "id_cliente", draw(seed, f"{tag}.id_cliente", key))
    begin, end = F.greatest("_mes", F.lit(first_day)), F.least(F.last_day("_mes"), F.lit(last_day))
    day = F.date_add(begin, (draw(seed, f"{tag}.data_pedido", key) % (F.date_diff(end, begin) + 1)).cast("int"))
    cents = F.col("_faixa") * STEP * 100 + draw(seed, f"{tag}.valor_total", key) % (STEP * 100)
    return drawn.select(
        "id_pedido", F.when(~F.col("_anonimo") | F.lit(attempt > 0), F.col("id_cliente")).alias("id_cliente"), "id_loja",
        F.when(F.col("_mes").isNotNull(), day).alias("data_pedido"), (cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("valor_total"), "status")


def generate_lookalike_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many invented orders as are stored, spread like them over stores, statuses, months and amounts."""
    return lookalike_orders(*(read_table(spark, data_dir, name) for name in ("pedidos", "clientes", "lojas")))
