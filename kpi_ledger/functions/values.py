"""Typing of verbatim value strings: sign, magnitude, unit and the scaled number.

Rules, in the order they apply:

* sign: negative when the string starts with ``(`` or ``-``; only the first character counts,
  so ``$-1.2M`` is positive.
* magnitude: the first ASCII digit run ``[0-9][0-9,]*(\\.[0-9]+)?`` with commas removed, so
  ``.5%`` has magnitude 5 and ``N/A`` none.
* unit: contains ``%`` -> pct; ends in ``bps`` -> bps; ends in ``x`` -> ratio_x; ends in
  ``M``, ``B``, ``k`` or ``K`` -> currency_m; otherwise count. One closing parenthesis may
  follow the suffix. Case matters: ``8.4m`` is a count.
* number: money is scaled to millions by appending a decimal exponent to the digits before
  the single cast, so ``$700k`` becomes exactly the double nearest 0.7.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGNITUDE = r"([0-9][0-9,]*(?:\.[0-9]+)?)"

# Unit names, in the order their tests apply.
UNITS = ("pct", "bps", "ratio_x", "currency_m", "count")

# Decimal exponent that scales a money suffix to millions.
MONEY_EXPONENT = {"B": "e3", "M": "e0", "k": "e-3", "K": "e-3"}


def is_negative(v: Column) -> Column:
    return v.startswith("(") | v.startswith("-")


def magnitude_text(v: Column) -> Column:
    """Digits of the magnitude with commas removed, or null."""
    return F.replace(F.nullif(F.regexp_extract(v, MAGNITUDE, 1), F.lit("")), F.lit(","), F.lit(""))


def magnitude(v: Column) -> Column:
    return magnitude_text(v).try_cast("double")


def _has_suffix(v: Column, *suffixes: str) -> Column:
    """Whether ``v`` ends in one of the suffixes, which one closing parenthesis may follow."""
    return reduce(or_, [v.endswith(end) for s in suffixes for end in (s, f"{s})")])


def value_unit(v: Column) -> Column:
    return (F.when(v.contains("%"), "pct")
            .when(_has_suffix(v, "bps"), "bps")
            .when(_has_suffix(v, "x"), "ratio_x")
            .when(_has_suffix(v, *MONEY_EXPONENT), "currency_m")
            .otherwise("count"))


def money_exponent(v: Column) -> Column:
    expr = F.lit("e0")
    for letter, exponent in MONEY_EXPONENT.items():
        expr = F.when(_has_suffix(v, letter), exponent).otherwise(expr)
    return expr


def value_number(v: Column) -> Column:
    """Signed value, money in millions; null when there is no magnitude."""
    exponent = F.when(value_unit(v) == "currency_m", money_exponent(v)).otherwise(F.lit("e0"))
    sign = F.when(is_negative(v), "-").otherwise("")
    return F.concat(sign, magnitude_text(v), exponent).try_cast("double")
