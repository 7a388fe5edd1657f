"""Exact simple returns between two decimal(12,4) prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RETURN_TYPE = "decimal(10,6)"
RETURN_LIMIT = 10000


def _unscaled(price: Column) -> Column:
    """A decimal(12,4) price in units of 0.0001, as a long."""
    return (price * 10000).cast("bigint")


def _exact_div(n: Column, m: Column) -> Column:
    """Floor division of non-negative longs, exact for any 64-bit operands."""
    whole = (n - F.pmod(n, m)).cast("decimal(38,0)") / m.cast("decimal(38,0)")
    return whole.cast("bigint")


def exact_return(close: Column, base: Column) -> Column:
    """``close / base - 1`` computed exactly and rounded once, half away from
    zero, to 6 places (127 over 128 gives -0.007813).

    With ``a`` and ``b`` the prices in units of 0.0001, the result in millionths
    is ``sign * ((2 * |a - b| * 10^6 + |b|) div (2 * |b|))``, all in 64-bit
    integers.  Null when the base is null or zero, or when the magnitude is
    10000 or more and would not fit the mart's decimal(10,6).
    """
    a = _unscaled(close)
    b = _unscaled(base)
    diff = a - b
    divisor = F.when(b != 0, F.abs(b) * 2)
    millionths = _exact_div(F.abs(diff) * 2000000 + F.abs(b), divisor)
    signed = F.signum(diff).cast("bigint") * F.signum(b).cast("bigint") * millionths
    fits = F.abs(signed) < RETURN_LIMIT * 1000000
    as_decimal = (signed.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast(RETURN_TYPE)
    return F.when(fits, as_decimal)
