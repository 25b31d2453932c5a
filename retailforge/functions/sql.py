"""SQL text for the same normalisations, for DuckDB cross-checks.

DuckDB's regular expressions accept the same character class as Spark's, so the
status and email keys agree between the two engines.
"""

from __future__ import annotations

from .text import SPACE_CLASS


def strip_space_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def status_key_sql(expr: str = "status") -> str:
    return f"lower({strip_space_sql(expr)})"


def email_key_sql(expr: str = "email") -> str:
    return f"nullif(lower({strip_space_sql(expr)}), '')"


def phone_key_sql(expr: str = "telefone") -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    national = f"(CASE WHEN length({digits}) > 11 AND starts_with({digits}, '55') THEN substr({digits}, 3) ELSE {digits} END)"
    bare = f"regexp_replace({national}, '^0+', '')"
    return f"(CASE WHEN length({bare}) >= 10 THEN {bare} END)"


def trimmed_length_sql(expr: str) -> str:
    return f"length(rtrim({expr}, ' '))"


def cents_sql(expr: str) -> str:
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2)"
