"""Invented contacts in place of real ones: different contacts stay different, equal ones equal.

A phone number is permuted among all numbers of its length with rounds that each shift one half
by an amount drawn from the other half and a seed. Rounds can be undone, so no two numbers meet.
An email gets a digest of its own in its address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .draws import draw, pick
from .fake import plain_letters
from .vocab import EMAIL_DOMAINS, GIVEN_NAMES, SURNAMES

_ROUNDS = 4
_TAIL = 100_000  # values of a number's last five digits


def permuted_number(seed: int, digits: Column) -> Column:
    """Another number of 10 or 11 digits for one such, never itself, never starting with 0.

    The rounds are run, the last five digits moved on by one, and the rounds undone: a plain
    permutation could leave some numbers as they are.
    """
    unit = F.when(F.length(digits) == 11, 100_000).otherwise(10_000).cast("long")
    head = F.substring(digits, 1, 6).cast("long")
    head = F.when(F.length(digits) == 11, head).otherwise(F.floor(head / 10)) - unit
    tail = F.right(digits, F.lit(5)).cast("long")

    def turn(halves: Column, step: Column) -> Column:
        h, t = halves["h"], halves["t"]
        number = F.when(step < _ROUNDS, step).otherwise(2 * _ROUNDS - step)
        way = F.when(step < _ROUNDS, 1).otherwise(-1)
        shift = lambda other: way * (draw(seed, "mascara.telefone", F.concat_ws(":", number, F.length(digits), other)) % F.lit(1 << 40))
        moved = F.when(number % 2 == 0, F.struct(F.pmod(h + shift(t), 9 * unit).alias("h"), t.alias("t"))).otherwise(
            F.struct(h.alias("h"), F.pmod(t + shift(h), F.lit(_TAIL)).alias("t")))
        return F.when(step == _ROUNDS, F.struct(h.alias("h"), ((t + 1) % _TAIL).alias("t"))).otherwise(moved)

    start = F.struct(head.cast("long").alias("h"), tail.alias("t"))
    return F.reduce(F.sequence(F.lit(0), F.lit(2 * _ROUNDS)), start, turn, lambda halves: F.concat(
        (halves["h"] + unit).cast("string"), F.lpad(halves["t"].cast("string"), 5, "0")))


def masked_phone(seed: int, phone: Column, known: Column) -> Column:
    """An invented phone; two are equal exactly when their normalised forms ``known`` are. Null stays null.

    Phones without a normalised form, and those too long for a national number, get one drawn
    from a digest of their digits.
    """
    national = F.regexp_replace(permuted_number(seed, known), "^(..)(.+)(....)$", "($1) $2-$3")
    drawn = draw(seed, "mascara.outros", F.coalesce(known, phone))
    return F.when(phone.isNull(), None).when(F.length(known) <= 11, national).otherwise(F.concat(F.lit("+999 "), F.lpad(drawn.cast("string"), 19, "0")))


def masked_email(seed: int, salt: str, known: Column) -> Column:
    """An invented address for each lower-case email without outer white space, different for different ones."""
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:{salt}:"), known), 256), 1, 32)
    word = lambda tag, words: plain_letters(F.lower(pick(words, draw(seed, f"mascara.{tag}", known))))
    return F.concat(word("a", GIVEN_NAMES), F.lit("."), word("b", SURNAMES), F.lit("."), digest, F.lit("@"), pick(EMAIL_DOMAINS, draw(seed, "mascara.c", known)))


def masked_email_pattern() -> str:
    """A pattern that every masked email matches."""
    return r"^[a-z]+\.[a-z]+\.[0-9a-f]{32}@(" + "|".join(d.replace(".", r"\.") for d in EMAIL_DOMAINS) + ")$"
