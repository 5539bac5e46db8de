"""Small column-expression helpers, all built from Spark SQL built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def ident(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for a SQL expression string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col(c))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-infinity become NULL (pandas treats them as missing in statistics)."""
    x = col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(POS_INF)), F.lit(None).cast("double")).otherwise(x)


def signed_ratio(num: str | Column, den: str | Column, scale: float | None = None, on_zero: str = "inf") -> Column:
    """``num / den * scale`` with floating-point semantics for a zero divisor.

    ``x / 0`` is +infinity for positive ``x``, -infinity for negative ``x`` and
    NULL for ``0 / 0``; a NULL operand gives NULL.  ``on_zero="null"`` maps
    every zero divisor to NULL instead.  Spark's ANSI division would raise, so
    the zero branch is explicit.
    """
    n = col(num).cast("double")
    d = col(den).cast("double")
    q = n / d
    if scale is not None:
        q = q * F.lit(float(scale))
    if on_zero == "null":
        zero = F.lit(None).cast("double")
    elif on_zero == "inf":
        zero = (
            F.when(n > 0, F.lit(POS_INF))
            .when(n < 0, F.lit(NEG_INF))
            .otherwise(F.lit(None).cast("double"))
        )
    else:
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")
    return F.when(d == 0, zero).otherwise(q)


def pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from co-moments; NULL for a constant side or fewer than two rows."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
