"""Stored tables: existence, creation, column backfill and per-run appends.

A ``TableStore`` keeps each table as a Parquet folder under a root. Rows a load
run appends go to their own partition ``carga=<run id>``, written with dynamic
partition overwrite: writing a run again replaces exactly that run's rows, so
a restarted run can never leave its rows twice. A store can sit on top of a
read-only base folder holding an earlier snapshot (``<base>/<table>.parquet``),
whose rows count as the table's older rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.audit import stamp_default
from ..operators.constraints import check_foreign_key, check_primary_key, conform_schema
from ..operators.keys import assign_identity
from ..session import shared_dir
from ..spec import SPECS, TableSpec

RUN_COLUMN = "carga"
# SQL for the current UTC wall time in whole milliseconds, whatever the session's zone.
UTC_NOW = "CAST(date_trunc('MILLISECOND', convert_timezone(current_timezone(), 'UTC', localtimestamp())) AS TIMESTAMP_NTZ)"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        # Base tables read through the session catalog (after a column backfill).
        self.base_catalog: dict[str, str] = {}

    # --- locations -------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def base_path(self, name: str) -> str | None:
        return f"{self.base_dir}/{name}.parquet" if self.base_dir else None

    def run_path(self, name: str, run_id: str) -> str:
        return f"{self.path(name)}/{RUN_COLUMN}={run_id}"

    def catalog_table(self, name: str) -> str:
        return catalog_name(name, self.path(name))

    def _has_base(self, name: str) -> bool:
        bp = self.base_path(name)
        return bp is not None and path_exists(self.spark, bp)

    def _has_own(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        return self._has_base(name) or self._has_own(name)

    # --- reading -----------------------------------------------------------------------
    def read(self, spec: TableSpec, exclude_run: str | None = None) -> DataFrame:
        """All rows of the table; ``exclude_run`` leaves out one run's partition."""
        parts = []
        if spec.name in self.base_catalog:
            parts.append(self.spark.table(self.base_catalog[spec.name]))
        elif self._has_base(spec.name):
            parts.append(self.spark.read.parquet(self.base_path(spec.name)))
        if self._has_own(spec.name):
            # The declared schema is given, so an empty table needs no data file to infer from.
            schema = T.StructType(spec.schema.fields + [T.StructField(RUN_COLUMN, T.StringType())])
            own = self.spark.read.schema(schema).parquet(self.path(spec.name))
            if exclude_run is not None and RUN_COLUMN in own.columns:
                own = own.where(F.col(RUN_COLUMN) != F.lit(exclude_run))
            parts.append(own.drop(RUN_COLUMN))
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def read_runs(self, spec: TableSpec) -> DataFrame:
        """Rows this store wrote, with the run (``carga``) that wrote them."""
        schema = T.StructType(spec.schema.fields + [T.StructField(RUN_COLUMN, T.StringType())])
        if not self._has_own(spec.name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(spec.name)).where(F.col(RUN_COLUMN).isNotNull())

    # --- writing -----------------------------------------------------------------------
    def create_empty(self, spec: TableSpec) -> None:
        empty = self.spark.createDataFrame([], spec.schema).withColumn(RUN_COLUMN, F.lit(None).cast("string"))
        empty.write.mode("errorifexists").partitionBy(RUN_COLUMN).parquet(self.path(spec.name))

    def write_run(self, df: DataFrame, spec: TableSpec, run_id: str) -> None:
        """Write one run's rows as its own partition, replacing an earlier attempt."""
        self.write_runs(df.withColumn(RUN_COLUMN, F.lit(run_id)), spec)

    def write_runs(self, df: DataFrame, spec: TableSpec) -> None:
        """Write the rows of several runs, named in the run column, each as its own partition."""
        (
            df.select(*spec.columns, RUN_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_COLUMN)
            .parquet(self.path(spec.name))
        )

    def empty_run(self, spec: TableSpec, run_id: str) -> None:
        """Replace a run's rows by none."""
        none = self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        none.write.mode("overwrite").parquet(self.run_path(spec.name, run_id))


def ensure_table(store: TableStore, spec: TableSpec) -> bool:
    """Create the table empty, with its declared schema, when absent; report whether created.

    A created table is also declared in the session catalog, as ``store.catalog_table``.
    An existing table keeps its schema and rows, even if they differ from the
    declaration.
    """
    if store.exists(spec.name):
        return False
    store.create_empty(spec)
    declare_table(store, spec)
    return True


def declare_table(store: TableStore, spec: TableSpec) -> str:
    """Make a table that the store wrote known to the session catalog; return its name there.

    The catalog holds the declared types and widths, so an SQL insert of a longer value
    fails. Calling again only adds the runs written since; a new session whose catalog
    does not last calls it once.
    """
    table = store.catalog_table(spec.name)
    store.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl()}, {RUN_COLUMN} STRING) USING parquet "
                    f"PARTITIONED BY ({RUN_COLUMN}) LOCATION '{store.path(spec.name)}'")
    store.spark.catalog.recoverPartitions(table)
    return table


def ensure_column(spark: SparkSession, table: str, column: str, sql_type: str, existing_value: str,
                  insert_default: str | None = None) -> bool:
    """Add ``column`` to a catalog table when absent; report whether it was added.

    Only table metadata changes: existing rows read ``existing_value`` (a SQL
    literal) and later inserts that omit the column get ``insert_default``. No
    data file is rewritten, whatever the table's size.
    """
    if column in [c.name for c in spark.catalog.listColumns(table)]:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {sql_type} DEFAULT {existing_value})")
    if insert_default is not None:
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN {column} SET DEFAULT {insert_default}")
    return True


def register_table(spark: SparkSession, table: str, location: str) -> None:
    """Make a Parquet location known to the session catalog as an external table."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def timestamp_ntz_literal(value: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ', timespec='milliseconds')}'"


def scan_keys(store: TableStore, spec: TableSpec) -> DataFrame:
    """Every key of a stored table (a one-column DataFrame, never collected)."""
    return store.read(spec).select(spec.key)


def clashing_keys(existing: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of ``rows`` that are NULL, repeated or taken by an ``existing`` row, with their count.

    Only stored keys within the batch's range can clash. The scan gets that range as a filter
    and skips all files without such keys, so a batch that continues the table reads next to nothing.
    """
    low, high = rows.agg(F.min(spec.key), F.max(spec.key)).first()
    near = existing.where(F.col(spec.key).between(F.lit(low), F.lit(high)))
    clashing = near.join(rows.select(spec.key), spec.key, "left_semi")
    return check_primary_key(rows, spec.key, clashing)


def refuse_taken_keys(existing: DataFrame, rows: DataFrame, spec: TableSpec) -> None:
    """Raise when a key of ``rows`` is NULL, repeated or taken."""
    if clashing_keys(existing, rows, spec).limit(1).count():
        raise ValueError(f"{spec.name}: batch rejected, a key is NULL or repeated; nothing written")


def append_rows(store: TableStore, df: DataFrame, spec: TableSpec, run_id: str, now=None,
                order_by: list[str] | None = None) -> int:
    """Validate a batch against the declared table and append it as one run; return its row count.

    A missing key column is filled with dense keys continuing the table (in
    ``order_by`` order), a missing stamp with ``now`` cut to milliseconds. Width,
    type, NOT NULL, key and reference rules are checked first; any violation
    rejects the whole batch and nothing is written.
    """
    shared_dir(store.spark)
    existing = store.read(spec, exclude_run=run_id)
    batch = df
    if spec.key not in batch.columns:
        batch = assign_identity(batch, spec.key, order_by or [c for c in batch.columns], existing=existing)
    batch = stamp_default(batch, spec.audit_column, now)
    conformed = conform_schema(batch, spec).checkpoint(eager=True)
    bad = conformed.where(F.size("violacoes") > 0).limit(1).collect()
    if bad:
        raise ValueError(f"{spec.name}: batch rejected, a row breaks {list(bad[0]['violacoes'])}; nothing written")
    rows = conformed.drop("violacoes")
    refuse_taken_keys(existing, rows, spec)
    for fk in spec.foreign_keys:
        parent = store.read(SPECS[fk.parent])
        if check_foreign_key(rows, fk.column, parent, fk.parent_key).limit(1).count():
            raise ValueError(f"{spec.name}: batch rejected, {fk.column} points at no {fk.parent} row; nothing written")
    store.write_run(rows, spec, run_id)
    return rows.count()


def lasting_stamp(spark: SparkSession, path: str, now: dt.datetime) -> dt.datetime:
    """The time first given for ``path``, cut to milliseconds: later calls, in any session, get it back."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        first = now.replace(microsecond=now.microsecond - now.microsecond % 1000)
        row = spark.range(1).select(F.lit(first.isoformat()).alias("stamp"))
        row.coalesce(1).write.mode("overwrite").parquet(path)
    return dt.datetime.fromisoformat(spark.read.parquet(path).first()["stamp"])


def catalog_name(name: str, location: str) -> str:
    """A catalog name for a table at ``location``, unique per location."""
    return f"{name}_{hashlib.md5(location.encode()).hexdigest()[:10]}"


def ensure_stamp(store: TableStore, spec: TableSpec, now: dt.datetime) -> bool:
    """Give a base table that lacks the audit column the column, stamped ``now`` for its rows.

    Only catalog metadata changes (a column default); later reads of the store
    see the stamp. The store keeps the first stamp, so a later session gives the
    same rows the same one. Returns whether the column was added.
    """
    base = store.base_path(spec.name)
    if base is None or not path_exists(store.spark, base):
        return False
    if spec.audit_column in store.spark.read.parquet(base).columns:
        return False
    table = catalog_name(spec.name, base)
    register_table(store.spark, table, base)
    added = ensure_column(
        store.spark, table, spec.audit_column, "TIMESTAMP_NTZ",
        timestamp_ntz_literal(lasting_stamp(store.spark, f"{store.root}/_carimbos/{spec.name}", now)),
        insert_default=UTC_NOW,
    )
    store.base_catalog[spec.name] = table
    return added
