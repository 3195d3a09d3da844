"""Amount arithmetic for reconciliation.

Amounts are stored and matched as doubles but reported in cents. Rounding to cents
follows Spark's double-to-decimal cast: the double's shortest decimal spelling,
rounded half away from zero (1.005 becomes 1.01). ``try_cast`` keeps a NaN or an
out-of-range value from failing an ANSI-mode job; it yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported amounts: 23 digits, 2 after the point. A difference of two is
# decimal(24,2); a sum is decimal(33,2).
CENTS_TYPE = "decimal(23,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """The amount rounded half away from zero to two decimals."""
    return _col(amount).try_cast(CENTS_TYPE)


def amount_difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Round both amounts to cents first, then subtract: decimal(24,2)."""
    return cents(minuend) - cents(subtrahend)


def within_tolerance(other: Column | str, base: Column | str, pct: float = 1.0) -> Column:
    """True when ``other`` equals ``base`` or lies strictly within ``pct`` percent of it.

    The threshold is ``base * pct / 100`` on doubles with no absolute value, so a
    zero or negative base matches only exactly. Null on either side is never true.
    """
    o, b = _col(other), _col(base)
    if pct == 0:
        return o == b
    return (o == b) | (F.abs(o - b) < b * F.lit(float(pct)) / F.lit(100.0))
