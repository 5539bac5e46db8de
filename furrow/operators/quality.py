"""Generic data-quality operators: distributions, rule counts, label audits, value counts, duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_distribution(df: DataFrame, value: str, upper: float = 1000) -> DataFrame:
    """Rows, min, max, mean, population std, zeros and values strictly above ``upper``.

    Statistics are over non-null values (NULL when there are none); the
    counts are 0 then.
    """
    v = F.col(value)
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).cast("double").alias("avg"),
        F.stddev_pop(v).alias("std_dev"),
        F.count_if(v == 0).cast("bigint").alias("zero_count"),
        F.count_if(v > F.lit(upper)).cast("bigint").alias("above_count"),
    )


def rule_counts(df: DataFrame, rules: Mapping[str, Column], total: str | None = "total_records") -> DataFrame:
    """One row: for each named rule, the rows where it is true (a NULL outcome is not counted)."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(rule).cast("bigint").alias(name) for name, rule in rules.items()]
    return df.agg(*aggs)


def label_length_audit(df: DataFrame, label: str) -> DataFrame:
    """Each stored value of ``label`` (NULL a group) with its UTF-8 byte length and frequency."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("frequency"))
        .select(label, F.octet_length(label).cast("int").alias("length"), "frequency")
        .orderBy(F.col(label).asc_nulls_first())
    )


def value_counts(df: DataFrame, value: str | Column, name: str | None = None) -> DataFrame:
    """Rows per value (NULL a group), ordered by value with NULL first."""
    c = F.col(value) if isinstance(value, str) else value
    label = name or (value if isinstance(value, str) else "value")
    return (
        df.select(c.alias(label))
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col(label).asc_nulls_first())
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "duplicate_count") -> DataFrame:
    """Key combinations (NULL a value of its own) held by more than one row, largest first."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
        .orderBy(F.col(name).desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )
