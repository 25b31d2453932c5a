"""The daily load: ensure the tables, append invented stores, customers and orders.

A run is identified by its parameters. Before writing anything it reserves a
key range per table in a small ledger (``_cargas``); each table write then puts
the run's rows in the run's own partition, and a record of completion follows
once the rows read back match the reservation. Running the same parameters again
(a restart after a stop at any point) reads the reservation back, skips the
completed tables and replaces what an incomplete write left, so each row of the
run exists exactly once, with the same keys and values as an uninterrupted run.

Reservations are made one run at a time by one coordinator per store; runs
started together from one Spark driver (``concurrent_loads``) reserve disjoint
ranges in turn and then write in parallel.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import too_long
from ..operators.constraints import check_foreign_key
from ..session import checkpointed, new_work_path
from ..sources.tables import TableStore, ensure_stamp, ensure_table, path_exists
from ..spec import CUSTOMERS, ORDERS, RETAIL_TABLES, STORES, TableSpec
from .generate import generate_customer_rows, generate_order_rows, generate_store_rows

LEDGER = "_cargas"
COMPLETED = "_concluidas"
LEDGER_SCHEMA = T.StructType([
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("menor_id", T.LongType()),
    T.StructField("maior_id", T.LongType()),
])
REPORT_COLUMNS = ["tabela", "linhas", "menor_id", "maior_id"]


@dataclass(frozen=True)
class LoadParams:
    seed: int = 42
    as_of: dt.date = dt.date(2025, 8, 4)
    now: dt.datetime = dt.datetime(2025, 8, 5, 0, 0, 0, 456000)
    sizes: tuple[int, int, int] = (2, 10, 20)

    @property
    def run_id(self) -> str:
        stamp = self.now.strftime("%Y%m%dT%H%M%S") + f"{self.now.microsecond // 1000:03d}"
        return f"{self.as_of:%Y%m%d}_s{self.seed}_{stamp}_" + "-".join(str(s) for s in self.sizes)


def _ledger_path(store: TableStore, run_id: str | None = None) -> str:
    base = f"{store.root}/{LEDGER}"
    return base if run_id is None else f"{base}/carga={run_id}"


def read_reservation(store: TableStore, run_id: str) -> DataFrame | None:
    path = _ledger_path(store, run_id)
    if not path_exists(store.spark, path):
        return None
    return store.spark.read.schema(LEDGER_SCHEMA).parquet(path)


def reserve_keys(store: TableStore, params: LoadParams) -> dict[str, tuple[int, int]]:
    """Key range per table for this run, reserved once and read back afterwards."""
    spark = store.spark
    existing = read_reservation(store, params.run_id)
    if existing is None:
        others = None
        if path_exists(spark, _ledger_path(store)):
            others = spark.read.schema(T.StructType(LEDGER_SCHEMA.fields + [T.StructField("carga", T.StringType())])).parquet(_ledger_path(store)).where(
                F.col("carga") != params.run_id)
        # The largest key held by rows outside this run, or reserved by another run: one job for all tables.
        tops = reduce(DataFrame.unionByName, [
            store.read(spec, exclude_run=params.run_id).agg(F.max(spec.key).cast("long").alias("top"))
            .select(F.lit(spec.name).alias("tabela"), "top")
            for spec in RETAIL_TABLES
        ])
        if others is not None:
            tops = tops.unionByName(others.groupBy("tabela").agg(F.max("maior_id").alias("top")))
        top_of = {}
        for r in tops.collect():
            top_of[r.tabela] = max(top_of.get(r.tabela, 0), r.top or 0)
        rows = [
            (spec.name, int(size), top_of.get(spec.name, 0) + 1, top_of.get(spec.name, 0) + int(size))
            for spec, size in zip(RETAIL_TABLES, params.sizes)
        ]
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            _ledger_path(store, params.run_id))
        existing = read_reservation(store, params.run_id)
    return {r.tabela: (r.menor_id, r.linhas) for r in existing.collect()}


def _reject_if_invalid(df: DataFrame, spec: TableSpec, store: TableStore, first: int, n: int) -> None:
    """Refuse the table's batch when any row breaks a declared rule, repeated keys included.

    The keys must fill the reserved range, which lies beyond all other keys, so no
    look at the stored keys is needed.
    """
    rules = [F.col(spec.key).isNull(), F.col(spec.audit_column).isNull()]
    rules += [too_long(c, w) for c, w in spec.widths.items()]
    bad = df.where(reduce(lambda a, b: a | b, rules)).limit(1).count()
    if bad:
        raise ValueError(f"{spec.name}: generated rows break a declared rule; nothing written")
    keys = df.agg(F.count(F.lit(1)), F.countDistinct(spec.key), F.min(spec.key), F.max(spec.key)).first()
    if n and tuple(keys) != (n, n, first, first + n - 1) or not n and keys[0]:
        raise ValueError(f"{spec.name}: keys {tuple(keys)} do not fill the {n} reserved from {first}; nothing written")
    for fk in spec.foreign_keys:
        parent = store.read(next(s for s in RETAIL_TABLES if s.name == fk.parent))
        if check_foreign_key(df, fk.column, parent, fk.parent_key).limit(1).count():
            raise ValueError(f"{spec.name}: {fk.column} points at no {fk.parent} row; nothing written")


def _completed(store: TableStore, spec: TableSpec, run_id: str) -> str:
    return f"{store.root}/{COMPLETED}/carga={run_id}/tabela={spec.name}"


def _load_table(store: TableStore, spec: TableSpec, params: LoadParams, reservation, build) -> None:
    done = _completed(store, spec, params.run_id)
    if path_exists(store.spark, f"{done}/_SUCCESS"):
        return
    first, n = reservation[spec.name]
    rows = checkpointed(build(first, n))
    _reject_if_invalid(rows, spec, store, first, n)
    store.write_run(rows, spec, params.run_id)
    written = store.read_runs(spec).where(F.col("carga") == params.run_id).agg(F.count(F.lit(1)).alias("linhas"))
    if written.first()["linhas"] != n:
        raise RuntimeError(f"{spec.name}: {written.first()['linhas']} rows were written of {n} reserved; run the load again")
    written.write.mode("overwrite").parquet(done)


def load_stores(store: TableStore, params: LoadParams, reservation) -> None:
    spark = store.spark
    _load_table(store, STORES, params, reservation, lambda first, n: generate_store_rows(
        spark, n, seed=params.seed, first_id=first, now=params.now))


def load_customers(store: TableStore, params: LoadParams, reservation) -> None:
    spark = store.spark
    _load_table(store, CUSTOMERS, params, reservation, lambda first, n: generate_customer_rows(
        spark, n, seed=params.seed, first_id=first, as_of=params.as_of, now=params.now))


def load_orders(store: TableStore, params: LoadParams, reservation) -> None:
    spark = store.spark

    def build(first, n):
        # Parents are read after the parent writes, so every committed parent can be drawn.
        customers = store.read(CUSTOMERS).select("id_cliente")
        stores = store.read(STORES).select("id_loja")
        return generate_order_rows(spark, n, customers, stores, seed=params.seed, first_id=first,
                                   as_of=params.as_of, now=params.now)

    _load_table(store, ORDERS, params, reservation, build)


def run_report(store: TableStore, params: LoadParams) -> DataFrame:
    return read_reservation(store, params.run_id).select(*REPORT_COLUMNS)


def ensure_schema(store: TableStore, now: dt.datetime | None = None) -> None:
    """Create absent tables (parents first); with ``now``, stamp base tables that lack updated_at."""
    for spec in RETAIL_TABLES:
        ensure_table(store, spec)
    if now is not None:
        for spec in RETAIL_TABLES:
            ensure_stamp(store, spec, now)


def daily_load(store: TableStore, params: LoadParams) -> DataFrame:
    """One complete run, or the rest of a stopped one; returns the run's report."""
    ensure_schema(store, params.now)
    reservation = reserve_keys(store, params)
    load_stores(store, params, reservation)
    load_customers(store, params, reservation)
    load_orders(store, params, reservation)
    return run_report(store, params)


def concurrent_loads(store: TableStore, runs: list[LoadParams], workers: int = 4) -> DataFrame:
    """Several runs at once: reserve in turn, write parents in parallel, then orders in parallel."""
    ensure_schema(store, min(p.now for p in runs))
    reservations = {p.run_id: reserve_keys(store, p) for p in runs}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(lambda p: (load_stores(store, p, reservations[p.run_id]),
                                 load_customers(store, p, reservations[p.run_id])), runs))
        list(pool.map(lambda p: load_orders(store, p, reservations[p.run_id]), runs))
    reports = [run_report(store, p).withColumn("carga", F.lit(p.run_id)) for p in runs]
    return reduce(DataFrame.unionByName, reports).select("carga", *REPORT_COLUMNS)


def sizes_for(spark: SparkSession, data_dir: str, share: float = 0.01) -> tuple[int, int, int]:
    """Run sizes proportional to the current tables, never below the daily defaults."""
    store = TableStore(spark, new_work_path(spark, "sizes"), base_dir=data_dir)
    counted = reduce(DataFrame.unionByName, [
        store.read(s).agg(F.count(F.lit(1)).alias("n")).select(F.lit(s.name).alias("tabela"), "n") for s in RETAIL_TABLES
    ])
    counts = {r.tabela: r.n for r in counted.collect()}
    return tuple(max(d, int(counts[s.name] * share)) for d, s in zip(LoadParams().sizes, RETAIL_TABLES))


def daily_retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run over the given tables; new rows go to a store under the shared folder."""
    store = TableStore(spark, new_work_path(spark, "daily_retail_load"), base_dir=data_dir)
    return daily_load(store, LoadParams(sizes=sizes_for(spark, data_dir)))


def concurrent_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three runs started together over the given tables."""
    store = TableStore(spark, new_work_path(spark, "concurrent_daily_loads"), base_dir=data_dir)
    base = LoadParams(sizes=sizes_for(spark, data_dir))
    runs = [replace(base, seed=base.seed + i, now=base.now + dt.timedelta(minutes=i)) for i in range(3)]
    return concurrent_loads(store, runs)


def _report_sql() -> str:
    parts = []
    for spec, default in zip(RETAIL_TABLES, LoadParams().sizes):
        n = f"greatest({default}, CAST(floor(count(*) * 0.01) AS BIGINT))"
        top = f"coalesce(max({spec.key}), 0)"
        parts.append(
            f"SELECT '{spec.name}' AS tabela, {n} AS linhas, {top} + 1 AS menor_id, {top} + {n} AS maior_id FROM {spec.name}"
        )
    return "\nUNION ALL\n".join(parts)


# The report of one run of default size over the given tables.
DAILY_RETAIL_LOAD_SQL = _report_sql()


def run_audit(store: TableStore) -> DataFrame:
    """Per run and table: rows written, key range and stamp range, read back from the run partitions."""
    parts = [
        store.read_runs(spec).groupBy("carga").agg(
            F.count(F.lit(1)).alias("linhas"),
            F.min(spec.key).cast("bigint").alias("menor_id"),
            F.max(spec.key).cast("bigint").alias("maior_id"),
            F.min(spec.audit_column).alias("primeiro_carimbo"),
            F.max(spec.audit_column).alias("ultimo_carimbo"),
        ).select("carga", F.lit(spec.name).alias("tabela"), "linhas", "menor_id", "maior_id", "primeiro_carimbo", "ultimo_carimbo")
        for spec in RETAIL_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
