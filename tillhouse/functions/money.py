"""Exact aggregation of monetary amounts.

Spark sums decimals of more than 18 digits as heap objects. Summing cents as 64-bit integers is
equally exact and much faster, so large aggregates work in cents and convert once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import AMOUNT_TYPE


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("bigint")


def to_amount(cents: Column) -> Column:
    """Convert cents to a decimal amount, treating null (an empty sum) as zero."""
    return (F.coalesce(cents, F.lit(0)) * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def total_amount(cents: Column | str) -> Column:
    """Return an aggregate expression that sums cents into a decimal amount."""
    return to_amount(F.sum(cents))
