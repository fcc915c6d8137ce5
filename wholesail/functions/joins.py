"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (``<=>``); Spark still plans
    it as a hash or sort-merge join. The right side's key columns are dropped.

    Both sides are aliased, so the condition also resolves when the right side
    was derived from the left one.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        e = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = e if cond is None else cond & e
    right_cols = [] if how in ("left_anti", "left_semi") else [
        F.col(f"r.{c}") for c in right.columns if c not in keys and c not in left.columns]
    return l.join(r, cond, how).select(*[F.col(f"l.{c}") for c in left.columns], *right_cols)
