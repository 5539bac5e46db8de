"""Outlier rules: interquartile fences and z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.quantiles import exact_quantiles


def iqr_fences(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Q1, Q3 and the fences ``Q1 - k IQR`` and ``Q3 + k IQR`` of non-null ``value``, per group.

    Columns: ``by..., n, q1, q3, lower, upper``; groups without a value are absent.
    """
    q = exact_quantiles(df, [value], {"q1": 0.25, "q3": 0.75}, by=by)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        "n",
        "q1",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly below ``lower`` or strictly above ``upper``; NULL stays NULL."""
    return (value < lower) | (value > upper)


def iqr_flag(df: DataFrame, value: str, keep: Sequence[str], k: float = 1.5, name: str = "is_outlier") -> DataFrame:
    """Per-row flag against fences from all non-null values of ``value``; a NULL value gives NULL.

    The fences are one row, so joining them is a broadcast of a single row.
    Without any value there are no fences, and every row keeps a NULL flag.
    """
    fences = iqr_fences(df, value, k=k).select("lower", "upper")
    v = F.col(value).cast("double")
    joined = df.join(F.broadcast(fences), F.lit(True), "left")
    return joined.select(*keep, v.alias(value), outside(v, F.col("lower"), F.col("upper")).alias(name))


def zscores(df: DataFrame, cols: Sequence[str], prefix: str = "z_", source: DataFrame | None = None) -> DataFrame:
    """Add ``(x - mean) / population std`` per column, both over the column's non-null values.

    ``z`` is NULL where ``x`` is NULL or the column is constant: summing over
    partitions can leave such a column a tiny deviation, so its extremes decide.
    The means and deviations are one row, broadcast to every partition; they
    are taken from ``source`` if ``df`` is that table with more columns.
    """
    extremes = {c: (F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))) for c in cols}
    stats = (df if source is None else source).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in cols],
        *[F.when(lo < hi, F.stddev_pop(F.col(c).cast("double"))).alias(f"_sd_{c}") for c, (lo, hi) in extremes.items()],
    )
    joined = df.crossJoin(F.broadcast(stats))
    zs = {
        f"{prefix}{c}": F.when(
            F.col(f"_sd_{c}") != 0, (F.col(c).cast("double") - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")
        )
        for c in cols
    }
    return joined.withColumns(zs).drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def any_beyond(cols: Sequence[str], threshold: float = 3.0) -> Column:
    """True when any of the z-score columns has ``|z| > threshold``; NULL scores never flag."""
    flags = [F.coalesce(F.abs(F.col(c)) > F.lit(threshold), F.lit(False)) for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out
