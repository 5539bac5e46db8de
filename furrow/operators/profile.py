"""Inspection and profiling operators.

Per-column statistics come from one wide aggregate (a single pass with
map-side partial aggregation) whose one-row result is reshaped to long form;
quantiles come from the distributed exact-quantile helper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.expressions import ident, text
from furrow.functions.quantiles import exact_quantiles


def _rows_of(one_row: DataFrame, fields: list[list[tuple[str, str]]]) -> DataFrame:
    """Turn a one-row aggregate into rows (bounded by the column count).

    ``fields`` holds one list of ``(name, sql expression)`` per output row.
    The expression is built as SQL text: one parse instead of a remote call
    per column operation.
    """
    structs = ", ".join("named_struct(" + ", ".join(f"{text(n)}, {e}" for n, e in row) + ")" for row in fields)
    return one_row.select(F.expr(f"inline(array({structs}))"))


def shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def schema_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type name and non-null count per column."""
    fields = df.schema.fields
    counts = df.selectExpr(*[f"count({ident(f.name)}) AS _c{i}" for i, f in enumerate(fields)])
    rows = [
        [
            ("position", f"CAST({i + 1} AS INT)"),
            ("column", text(f.name)),
            ("data_type", text(f.dataType.simpleString())),
            ("non_null", f"_c{i}"),
        ]
        for i, f in enumerate(fields)
    ]
    return _rows_of(counts, rows).orderBy("position")


def missing_counts(
    df: DataFrame, cols: Sequence[str] | None = None, order: str = "position", names: tuple[str, str] = ("column", "missing")
) -> DataFrame:
    """Missing values per column in long form.

    ``order="position"`` keeps column order; ``order="desc"`` puts the most
    missing first, ties by position.
    """
    cols = list(cols or df.columns)
    counts = df.selectExpr(*[f"count_if({ident(c)} IS NULL) AS _m{i}" for i, c in enumerate(cols)])
    name, missing = names
    rows = _rows_of(
        counts, [[("_pos", str(i)), (name, text(c)), (missing, f"CAST(_m{i} AS BIGINT)")] for i, c in enumerate(cols)]
    )
    if order == "desc":
        rows = rows.orderBy(F.col(missing).desc(), "_pos")
    elif order == "position":
        rows = rows.orderBy("_pos")
    else:
        raise ValueError(f"order must be 'position' or 'desc', not {order!r}")
    return rows.drop("_pos")


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table of simple per-column statistics over non-null values.

    Columns: ``_pos, column, count, missing, mean, std_samp, std_pop, min, max``
    (all statistics double; NULL for a column without values).  One pass:
    a single wide aggregate whose one-row result is reshaped.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = f"CAST({ident(c)} AS DOUBLE)"
        aggs += [
            f"count({x}) AS _n{i}",
            f"count_if({x} IS NULL) AS _m{i}",
            f"avg({x}) AS _a{i}",
            f"stddev_samp({x}) AS _s{i}",
            f"stddev_pop({x}) AS _p{i}",
            f"min({x}) AS _lo{i}",
            f"max({x}) AS _hi{i}",
        ]
    one = df.selectExpr(*aggs)
    rows = [
        [
            ("_pos", str(i)),
            ("column", text(c)),
            ("count", f"_n{i}"),
            ("missing", f"CAST(_m{i} AS BIGINT)"),
            ("mean", f"_a{i}"),
            ("std_samp", f"_s{i}"),
            ("std_pop", f"_p{i}"),
            ("min", f"_lo{i}"),
            ("max", f"_hi{i}"),
        ]
        for i, c in enumerate(cols)
    ]
    return _rows_of(one, rows)


def _stats_with_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    simple = column_stats(df, cols)
    quartiles = exact_quantiles(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quartiles = quartiles.select(F.col("column").alias("_qcol"), "q1", "median", "q3")
    # One row per column on both sides: the broadcast is bounded by the column count.
    return simple.join(F.broadcast(quartiles), simple["column"] == quartiles["_qcol"], "left").drop("_qcol")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column (pandas ``describe``)."""
    s = _stats_with_quartiles(df, cols)
    return s.orderBy("_pos").select(
        "column",
        "count",
        "mean",
        F.col("std_samp").alias("std"),
        "min",
        F.col("q1").alias("q25"),
        "median",
        F.col("q3").alias("q75"),
        "max",
    )


def six_number_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, Q1, median, mean, Q3, max and missing count per column (R ``summary``)."""
    s = _stats_with_quartiles(df, cols)
    return s.orderBy("_pos").select(
        F.col("column").alias("variable"), "min", "q1", "median", "mean", "q3", "max", "missing"
    )


def detailed_stats(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """Mean, median, sample sd, min, max, q25 and q75 per column, rounded half to even."""
    s = _stats_with_quartiles(df, cols)

    def r(c: str) -> Column:
        return F.bround(F.col(c), digits)

    return s.orderBy("_pos").select(
        F.col("column").alias("variable"),
        r("mean").alias("mean"),
        r("median").alias("median"),
        r("std_samp").alias("sd"),
        r("min").alias("min"),
        r("max").alias("max"),
        r("q1").alias("q25"),
        r("q3").alias("q75"),
    )


def describe_strings(df: DataFrame, cols: Sequence[str], order_by: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    A tie on frequency goes to the value seen first in ``order_by`` order.
    Values are first reduced to distinct ``(column, value)`` pairs, so a hot
    value costs one row after the map-side combine.
    """
    long = df.select(
        order_by, *[F.col(c).cast("string").alias(c) for c in cols]
    ).unpivot([order_by], list(cols), "column", "value")
    per_value = (
        long.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("freq"), F.min(order_by).alias("_first"))
    )
    per_column = per_value.groupBy("column").agg(
        F.sum("freq").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.max_by(F.struct("value", "freq"), F.struct(F.col("freq"), -F.col("_first"))).alias("_top"),
    )
    spine = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, column string")
    out = spine.join(F.broadcast(per_column), "column", "left")
    return out.orderBy("_pos").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.value").alias("top"),
        F.col("_top.freq").alias("freq"),
    )


def cardinality_summary(df: DataFrame, labels: Sequence[str], range_col: str, names: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per label (NULL counting as one more value) and the range of ``range_col``."""
    names = list(names or [f"unique_{c}" for c in labels])
    aggs = [
        (F.count_distinct(F.col(c)) + F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint").alias(n)
        for c, n in zip(labels, names)
    ]
    aggs += [F.min(range_col).cast("int").alias("first_year"), F.max(range_col).cast("int").alias("last_year")]
    out = df.agg(*aggs)
    return out.withColumn(
        "year_range",
        F.when(
            F.col("first_year").isNotNull(),
            F.concat_ws(" to ", F.col("first_year").cast("string"), F.col("last_year").cast("string")),
        ),
    ).select(*names, "first_year", "last_year", "year_range")


def mark_duplicates(df: DataFrame, order_by: str, cols: Sequence[str] | None = None, name: str = "is_duplicate") -> DataFrame:
    """True for each row that repeats an earlier row (in ``order_by``) on ``cols``; NULLs compare equal.

    The first occurrence per distinct row is found by an aggregate (map-side
    combined, so a group of many copies stays cheap) and joined back; the
    join on a hot key is split by adaptive skew-join handling.
    """
    cols = list(cols or [c for c in df.columns if c != order_by])
    firsts = df.groupBy(*cols).agg(F.min(order_by).alias("_first"))
    left = df.alias("_l")
    right = firsts.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    joined = left.join(right, cond, "left")
    return joined.select(
        *[F.col(f"_l.{c}") for c in df.columns],
        (F.col(f"_l.{order_by}") > F.col("_r._first")).alias(name),
    )


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows on ``cols`` (a value seen three times adds 2)."""
    cols = list(cols or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"))


def head_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` (a top-k, no global sort)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], n: int) -> DataFrame:
    """Last ``n`` rows in ``order``, returned in that order.

    ``reverse`` is ``order`` with every direction and NULL placement flipped.
    """
    return df.orderBy(*reverse).limit(n).orderBy(*order)
