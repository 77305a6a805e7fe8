"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives last digits that depend on
partition order, so sums here convert each value to cents as decimal(18,2)
(half-up rounding), add exactly, and return a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """An amount rounded to cents as decimal(18,2); NULL stays NULL."""
    return _col(c).try_cast(MONEY_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Sum of amounts rounded to cents, exact, as double; all-NULL gives NULL."""
    return F.sum(cents(c)).cast("double")
