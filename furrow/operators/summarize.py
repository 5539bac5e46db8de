"""Grouped summaries, rankings and top-k operators.

Every aggregate here is a hash aggregate with a map-side partial phase, so a
hot group collapses to one partial row per input partition before the
shuffle.  Top-k queries keep ``orderBy`` next to ``limit`` so that Spark
plans a ``TakeOrderedAndProject`` (per-partition top-k, no global sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.quantiles import exact_quantiles


def group_means(df: DataFrame, by: str, cols: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Mean of each of ``cols`` per ``by`` value (NULL keys left out by default)."""
    src = df.where(F.col(by).isNotNull()) if drop_null_keys else df
    return src.groupBy(by).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def group_mean_ranked(df: DataFrame, by: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per non-null ``by`` value, ranked lowest first (NULL means last, ties by key).

    The rank is numbered over range partitions (no single-task window), so
    any number of groups is fine.
    """
    from furrow.functions.sequence import with_sequence

    mean = name or f"avg_{value}"
    means = group_means(df, by, [value]).withColumnRenamed(value, mean)
    ranked = with_sequence(means, [F.col(mean).asc_nulls_last(), F.col(by).asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), by, mean).orderBy("rank")


def top_groups(
    df: DataFrame,
    by: str,
    aggs: Sequence[Column],
    order: Sequence[Column],
    k: int | None,
    min_count: int | None = None,
    count_name: str = "count",
) -> DataFrame:
    """``groupBy(by).agg(count, *aggs)``, keep groups of at least ``min_count`` rows, sort, take ``k``.

    The group size counts rows (rows with a missing measure included).
    """
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name), *aggs)
    if min_count is not None:
        grouped = grouped.where(F.col(count_name) >= min_count)
    ordered = grouped.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def grouped_summary(df: DataFrame, by: str | Sequence[str], value: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Per group of ``by``: rows, and mean, median, sample sd, min and max of non-null ``value``.

    Columns: ``by..., count, avg, median, sd, min, max``, then the ``extra``
    aggregates (named by their aliases).  The median comes from the
    distributed exact-quantile helper, so a hot group is not gathered in one
    task.  NULL keys form their own group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    v = F.col(value).cast("double")
    simple = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("avg"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *extra,
    )
    med = exact_quantiles(df, [value], {"median": 0.5}, by=keys).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "median"
    )
    cond = None
    for i, k in enumerate(keys):
        c = simple[k].eqNullSafe(med[f"_k{i}"])
        cond = c if cond is None else cond & c
    out = simple.join(med, cond, "left")
    extra_names = simple.columns[len(keys) + 5 :]
    return out.select(*keys, "count", "avg", "median", "sd", "min", "max", *extra_names)


def nlargest(df: DataFrame, value: str, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest non-null ``value``; the earlier row wins a tie."""
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(order_by).asc()).limit(n)


def nsmallest(df: DataFrame, value: str, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest non-null ``value``; the earlier row wins a tie."""
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).asc(), F.col(order_by).asc()).limit(n)
