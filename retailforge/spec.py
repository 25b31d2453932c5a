"""Declared schemas of the three stored retail tables.

The declaration carries what Parquet cannot enforce: string widths, the key,
NOT NULL columns and foreign keys. Operators take widths and keys from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    widths: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    audit_column: str = "updated_at"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        """Columns a caller supplies: everything but the key and the stamp."""
        return [c for c in self.columns if c not in (self.key, self.audit_column)]

    def ddl(self) -> str:
        """Column list for CREATE TABLE, with declared widths."""
        parts = []
        for f in self.schema.fields:
            if f.name in self.widths:
                kind = "CHAR" if f.name == "estado" else "VARCHAR"
                sql_type = f"{kind}({self.widths[f.name]})"
            else:
                sql_type = f.dataType.simpleString().upper()
            null = "" if f.nullable else " NOT NULL"
            parts.append(f"{f.name} {sql_type}{null}")
        return ", ".join(parts)


STORES = TableSpec(
    name="lojas",
    schema=T.StructType([
        T.StructField("id_loja", T.LongType(), False),
        T.StructField("nome_loja", T.StringType(), True),
        T.StructField("cidade", T.StringType(), True),
        T.StructField("estado", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]),
    key="id_loja",
    widths={"nome_loja": 80, "cidade": 60, "estado": 2},
    not_null=("id_loja", "updated_at"),
)

CUSTOMERS = TableSpec(
    name="clientes",
    schema=T.StructType([
        T.StructField("id_cliente", T.LongType(), False),
        T.StructField("nome", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("telefone", T.StringType(), True),
        T.StructField("data_cadastro", T.DateType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]),
    key="id_cliente",
    widths={"nome": 100, "email": 100, "telefone": 30},
    not_null=("id_cliente", "updated_at"),
)

ORDERS = TableSpec(
    name="pedidos",
    schema=T.StructType([
        T.StructField("id_pedido", T.LongType(), False),
        T.StructField("id_cliente", T.LongType(), True),
        T.StructField("id_loja", T.LongType(), True),
        T.StructField("data_pedido", T.DateType(), True),
        T.StructField("valor_total", T.DecimalType(10, 2), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]),
    key="id_pedido",
    widths={"status": 20},
    not_null=("id_pedido", "updated_at"),
    foreign_keys=(
        ForeignKey("id_cliente", "clientes", "id_cliente"),
        ForeignKey("id_loja", "lojas", "id_loja"),
    ),
)

# Parents come before the table that references them.
RETAIL_TABLES = (STORES, CUSTOMERS, ORDERS)
SPECS = {s.name: s for s in RETAIL_TABLES}

# Names of the rules a row can break, as reported by the checks.
LONG_RULE = {
    "nome_loja": "nome_loja_longo",
    "cidade": "cidade_longa",
    "estado": "estado_longo",
    "nome": "nome_longo",
    "email": "email_longo",
    "telefone": "telefone_longo",
    "status": "status_longo",
}
