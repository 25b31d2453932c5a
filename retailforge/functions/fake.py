"""Invented column values from deterministic draws.

Each generator takes the row key and a seed and returns a built-in expression;
no Python runs per row. A generator with several parts draws each part under
its own tag, so columns and parts are independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .draws import draw, pick
from .vocab import (
    AREA_CODES, BUSINESS_WORDS, CITY_NOUNS, CITY_PREFIXES, CITY_SUFFIXES, EMAIL_DOMAINS, GIVEN_NAMES,
    LEGAL_SUFFIXES, STATE_CODES, STATUS_CHOICES, SURNAMES,
)

# Accented letters and their plain forms, for email local parts.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def plain_letters(text: Column) -> Column:
    """Lower-case text without accents."""
    return F.translate(text, _ACCENTED, _PLAIN)


def company_name(seed: int, tag: str, key: Column) -> Column:
    """A surname, a business word and a legal suffix (at most 80 characters)."""
    return F.concat_ws(
        " ",
        pick(SURNAMES, draw(seed, f"{tag}.a", key)),
        pick(BUSINESS_WORDS, draw(seed, f"{tag}.b", key)),
        pick(LEGAL_SUFFIXES, draw(seed, f"{tag}.c", key)),
    )


def city_name(seed: int, tag: str, key: Column) -> Column:
    """Prefix, noun and optional suffix, e.g. 'Vila Formosa do Sul' (at most 60 characters)."""
    suffix = pick(CITY_SUFFIXES, draw(seed, f"{tag}.c", key))
    return F.concat_ws(
        " ",
        pick(CITY_PREFIXES, draw(seed, f"{tag}.a", key)),
        pick(CITY_NOUNS, draw(seed, f"{tag}.b", key)),
        F.when(suffix != "", suffix),
    )


def state_code(seed: int, tag: str, key: Column) -> Column:
    return pick(STATE_CODES, draw(seed, tag, key))


def person_name(seed: int, tag: str, key: Column) -> Column:
    """Given name and one or two surnames (at most 100 characters)."""
    second = pick(SURNAMES, draw(seed, f"{tag}.c", key))
    return F.concat_ws(
        " ",
        pick(GIVEN_NAMES, draw(seed, f"{tag}.a", key)),
        F.when(draw(seed, f"{tag}.d", key) % 2 == 0, second),
        pick(SURNAMES, draw(seed, f"{tag}.b", key)),
    )


def email_address(seed: int, tag: str, key: Column) -> Column:
    """given.surname or givensurnameNNN at a reserved example domain, drawn apart from the name."""
    given = plain_letters(F.lower(pick(GIVEN_NAMES, draw(seed, f"{tag}.a", key))))
    family = plain_letters(F.lower(pick(SURNAMES, draw(seed, f"{tag}.b", key))))
    number = (draw(seed, f"{tag}.c", key) % 1000).cast("string")
    local = F.when(draw(seed, f"{tag}.d", key) % 2 == 0, F.concat(given, F.lit("."), family)).otherwise(
        F.concat(given, family, number)
    )
    return F.concat(local, F.lit("@"), pick(EMAIL_DOMAINS, draw(seed, f"{tag}.e", key)))


def phone_number(seed: int, tag: str, key: Column) -> Column:
    """A mobile or land line in one of three common layouts (at most 30 characters)."""
    area = pick(AREA_CODES, draw(seed, f"{tag}.a", key))
    first = F.lpad((draw(seed, f"{tag}.b", key) % 10000).cast("string"), 4, "0")
    last = F.lpad((draw(seed, f"{tag}.c", key) % 10000).cast("string"), 4, "0")
    layout = draw(seed, f"{tag}.d", key) % 3
    return (
        F.when(layout == 0, F.concat(F.lit("("), area, F.lit(") 9"), first, F.lit("-"), last))
        .when(layout == 1, F.concat(F.lit("+55 "), area, F.lit(" 9"), first, F.lit("-"), last))
        .otherwise(F.concat(F.lit("0"), area, F.lit(" "), first, F.lit(" "), last))
    )


def date_between(seed: int, tag: str, key: Column, start: dt.date, end: dt.date) -> Column:
    """A day uniform over start..end, both ends included."""
    days = (end - start).days + 1
    return F.date_add(F.lit(start), (draw(seed, tag, key) % F.lit(days)).cast("int"))


def years_before(as_of: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier (28 February for a 29 February)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def uniform_amount(seed: int, tag: str, key: Column, low_cents: int = 5000, high_cents: int = 150000) -> Column:
    """Whole cents uniform over low..high, as decimal(10,2)."""
    cents = F.lit(low_cents) + draw(seed, tag, key) % F.lit(high_cents - low_cents + 1)
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def weighted_choice(seed: int, tag: str, key: Column, choices: list[tuple[str, int]] = STATUS_CHOICES) -> Column:
    """One value per row with probability proportional to its integer weight."""
    total = sum(w for _, w in choices)
    d = draw(seed, tag, key) % F.lit(total)
    out = None
    bound = 0
    for value, weight in choices:
        bound += weight
        out = F.when(d < bound, F.lit(value)) if out is None else out.when(d < bound, F.lit(value))
    return out
