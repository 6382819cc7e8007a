"""Guarded arithmetic for reports.

* ``ratio(a, b)``: null when either side is null or both are zero, +/-Infinity
  when only the divisor is zero, else ``a / b``.  It never raises, whatever the
  session's ANSI setting.
* Money is summed exactly: each double amount is cast to a decimal before the
  sum, so totals do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to accumulate money amounts: 38 digits, 6 after the point.
MONEY_TYPE = "decimal(38,6)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with the report's division rules (see module docstring)."""
    if isinstance(a, str) and isinstance(b, str):
        from ledgerlens.functions import sql
        return F.expr(sql.ratio(sql.ident(a), sql.ident(b)))
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(a > 0, F.lit(float("inf")))
              .when(a < 0, F.lit(float("-inf")))
              .otherwise(F.lit(None).cast("double")))
        .otherwise(a / b)
    )


def pct(a: Column | str, b: Column | str) -> Column:
    """``ratio(a, b) * 100``: divide first, then scale."""
    if isinstance(a, str) and isinstance(b, str):
        from ledgerlens.functions import sql
        return F.expr(sql.pct(sql.ident(a), sql.ident(b)))
    return ratio(a, b) * F.lit(100.0)


def money(col: Column | str) -> Column:
    """Cast a double amount to the exact money type."""
    if isinstance(col, str):
        from ledgerlens.functions import sql
        return F.expr(sql.money(sql.ident(col)))
    return _c(col).cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a double amount, skipping nulls, 0 when there are none, as double."""
    if isinstance(col, str):
        from ledgerlens.functions import sql
        return F.expr(sql.money_sum(sql.ident(col)))
    return F.coalesce(F.sum(money(col)), F.lit(0).cast(MONEY_TYPE)).cast("double")


def zero_sum(col: Column | str) -> Column:
    """Sum that skips nulls and is 0 when there are no values."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))
