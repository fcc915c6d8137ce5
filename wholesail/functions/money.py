"""Decimal arithmetic kept exact: money and quantities are decimal(18,4)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
SUM = "decimal(38,4)"
ONE_PERCENT = Decimal("0.01")


def dec(value: str | int | float, dtype: str = MONEY) -> Column:
    return F.lit(Decimal(str(value))).cast(dtype)


def percent_of(amount: Column, pct: Column, scale: int = 4) -> Column:
    """amount * pct / 100, rounded half away from zero, without a division."""
    return F.round(amount * pct * F.lit(ONE_PERCENT), scale).cast(MONEY)


def round_half_up(c: Column, scale: int, dtype: str | None = None) -> Column:
    """Spark's ``round`` rounds decimals half away from zero."""
    r = F.round(c, scale)
    return r.cast(dtype) if dtype else r
