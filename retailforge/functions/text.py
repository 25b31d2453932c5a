"""String normalisation shared by reports and checks.

All of these are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: ASCII controls that count as space, the
# next-line control and every Unicode separator (the no-break space included).
SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_SURROUNDING_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _SURROUNDING_SPACE, "")


def status_key(c: Column | str = "status") -> Column:
    """Status compared without case or surrounding space; NULL stays NULL."""
    return F.lower(strip_space(c))


def is_paid(c: Column | str = "status") -> Column:
    """True when the status key is 'pago' (NULL status gives false)."""
    return F.coalesce(status_key(c) == F.lit("pago"), F.lit(False))


def normalize_email(c: Column | str = "email") -> Column:
    """Lower-cased email without surrounding space; NULL when empty."""
    e = F.lower(strip_space(c))
    return F.when(F.length(e) > 0, e)


def normalize_phone(c: Column | str = "telefone") -> Column:
    """Comparable phone digits.

    Keep digits only; drop a leading country code 55 when more than 11 digits
    remain; drop trunk zeros; NULL when fewer than 10 digits are left.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when((F.length(digits) > 11) & digits.startswith("55"), F.substring(digits, 3, 1 << 20)).otherwise(digits)
    bare = F.regexp_replace(national, r"^0+", "")
    return F.when(F.length(bare) >= 10, bare)


def trimmed_length(c: Column | str) -> Column:
    """Characters in the value, trailing spaces ignored (as CHAR/VARCHAR compare)."""
    return F.char_length(F.rtrim(_col(c)))


def too_long(c: Column | str, width: int) -> Column:
    """True when a non-NULL value is wider than the declared width."""
    return F.coalesce(trimmed_length(c) > F.lit(width), F.lit(False))
