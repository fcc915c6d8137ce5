"""Column expressions that normalise codes, flags and status values.

Codes are text and keep leading zeros; they are never cast to numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """A code compared after trimming surrounding blanks (case kept)."""
    return F.trim(col_(c))


def ucode(c) -> Column:
    """A code compared after trimming, in any case."""
    return F.upper(F.trim(col_(c)))


def is_yes(c) -> Column:
    """True only for an 'S' flag (trimmed, any case); NULL and anything else false."""
    return F.coalesce(ucode(c) == F.lit("S"), F.lit(False))


def flag(c) -> Column:
    """'S' -> true, 'N' -> false, anything else or NULL -> NULL."""
    u = ucode(c)
    return F.when(u == "S", F.lit(True)).when(u == "N", F.lit(False))


def status_in(c, *values: str) -> Column:
    return F.coalesce(ucode(c).isin(*values), F.lit(False))


def not_voided(c) -> Column:
    """Status present and, trimmed, not 'A' in any case (NULL does not count)."""
    return F.coalesce(ucode(c) != F.lit("A"), F.lit(False))


def empty_to_null(c) -> Column:
    """Trimmed text, with the empty string meaning 'none'."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def wall_clock(value) -> Column:
    """A timestamp without time zone for a fixed wall-clock time.

    ``F.lit(datetime)`` builds a zoned timestamp, which shifts with the session
    time zone when compared with or cast to the tables' zone-less timestamps;
    casting the text form does not.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
