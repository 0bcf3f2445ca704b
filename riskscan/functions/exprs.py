"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(name: str) -> Column:
    """True when a numeric cell holds a number: neither NULL nor NaN."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def all_true(conditions: Iterable[Column]) -> Column:
    conds = list(conditions)
    if not conds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conds)


def all_present(names: Sequence[str]) -> Column:
    """True when every named numeric cell holds a number."""
    return all_true(present(n) for n in names)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0.0 when the denominator is 0.

    ``try_divide`` keeps ANSI mode from raising on a zero denominator.
    """
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def unit_hash(tag: str, key: Column) -> Column:
    """A repeatable number in [0, 1) for a key.

    The first 8 hex digits of ``md5(tag || key)``, read as an unsigned
    32-bit integer and divided by 2^32. The value depends only on the key,
    never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(tag), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# -- Exact decimal rounding ------------------------------------------------------------
#
# Java's formatter rounds the shortest decimal form of a double, so 0.15
# prints as 0.2 although the stored binary value is 0.1499999... Reports
# here round the exact binary value, halves away from zero. The product
# x * 10^d is computed exactly as the unevaluated sum p + e of two doubles
# (Dekker's two-product), which decides the rounding without any error.

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    p = a * F.lit(b)
    a_hi, a_lo = _split(a)
    c = F.lit(_SPLITTER * b)
    b_hi = c - (c - F.lit(b))
    b_lo = F.lit(b) - b_hi
    e = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return p, e


def round_half_away(x: Column, decimals: int) -> Column:
    """``x`` scaled by ``10^decimals`` and rounded to a whole number (bigint).

    Rounds the exact binary value of ``x``; exact halves go away from zero.
    """
    scale = float(10**decimals)
    mag = F.abs(x)
    p, e = _two_product(mag, scale)
    floor_p = F.floor(p).cast("double")
    # p - floor(p) - 0.5 is exact; compare it with -e without rounding.
    t = (p - floor_p) - F.lit(0.5)
    up = t >= -e
    n = F.when(up, floor_p + F.lit(1.0)).otherwise(floor_p).cast("long")
    return F.when(x < 0, -n).otherwise(n)


def format_fixed(x: Column, decimals: int) -> Column:
    """``x`` printed with ``decimals`` digits after the point.

    The exact binary value is rounded with halves away from zero, so 6.25
    prints as 6.3 and 0.15 (stored as 0.1499...) prints as 0.1.
    """
    n = round_half_away(x, decimals)
    mag = F.abs(n)
    if decimals == 0:
        body = mag.cast("string")
    else:
        unit = F.lit(10**decimals)
        body = F.concat(
            ((mag - mag % unit) / unit).cast("long").cast("string"),
            F.lit("."),
            F.lpad((mag % unit).cast("string"), decimals, "0"),
        )
    signed = F.when(n < 0, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(F.isnan(x), F.lit("NaN")).otherwise(signed)
