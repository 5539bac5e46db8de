"""Correlation and simple linear regression from co-moments.

All moments come from Spark's ``regr_*`` aggregates, which skip rows where
either side is NULL and merge partial states across partitions, so a whole
correlation matrix or a set of fits is one pass with map-side partial
aggregation and a one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.expressions import finite_or_null, ident, pearson

# Upper 2.5% points of Student's t distribution for 1..30 degrees of freedom.
T975_TABLE = [
    12.706204736174698, 4.302652729749464, 3.182446305284263, 2.7764451051977934, 2.570581835636314,
    2.4469118511449692, 2.3646242515927844, 2.306004135204168, 2.2621571628540993, 2.2281388519649385,
    2.200985160082949, 2.1788128296634177, 2.1603686564610127, 2.1447866879169273, 2.131449545559323,
    2.1199052992212173, 2.1098155778333156, 2.10092204024096, 2.0930240544083096, 2.0859634472658364,
    2.079613844727662, 2.0738730679040147, 2.068657610419041, 2.0638985616280205, 2.059538552753294,
    2.055529438642871, 2.0518305164802833, 2.048407141795244, 2.045229642132703, 2.0422724563012373,
]
# Upper 2.5% point of the standard normal distribution.
Z975 = 1.959963984540054


def t975(dof: Column) -> Column:
    """0.975 quantile of Student's t as a column expression.

    A table up to 30 degrees of freedom; above that the Cornish-Fisher
    expansion in powers of 1/dof (Abramowitz and Stegun 26.7.5), accurate
    to about 1e-8 at 31 degrees and better beyond.
    """
    x = Z975
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    v = dof.cast("double")
    series = F.lit(x) + F.lit(g1) / v + F.lit(g2) / F.pow(v, 2) + F.lit(g3) / F.pow(v, 3) + F.lit(g4) / F.pow(v, 4)
    table = F.array(*[F.lit(t) for t in T975_TABLE])
    return (
        F.when(dof < 1, F.lit(None).cast("double"))
        .when(dof <= len(T975_TABLE), F.element_at(table, dof.cast("int")))
        .otherwise(series)
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], complete: bool = False) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols``, diagonal included.

    ``complete=False`` drops missing values per pair (pandas); ``complete=True``
    keeps only rows where every column is present (R ``complete.obs``).
    Non-finite values count as missing.  Columns: ``col_x, col_y, r, n``; r is
    NULL for a constant column or fewer than two rows.

    Each row is turned into one ``(i, j, x, y)`` row per unordered pair and
    the co-moments are aggregated per pair.  The generator feeds the partial
    aggregate inside one code-generated stage, so only ``k (k + 1) / 2``
    partial rows per partition cross the shuffle, and the plan stays small
    however many columns there are.
    """
    cols = list(cols)
    src = df.select(*[finite_or_null(c).alias(c) for c in cols])
    if complete:
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        src = src.where(cond)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    cells = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'x', {ident(cols[i])}, 'y', {ident(cols[j])})" for i, j in pairs
    )
    long = src.select(F.expr(f"inline(array({cells}))")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"),
        # A constant side may keep a tiny remainder when partitions are merged; its extremes are exact.
        F.when(F.min("x") < F.max("x"), F.regr_sxx("y", "x")).otherwise(0.0).alias("sxx"),
        F.when(F.min("y") < F.max("y"), F.regr_syy("y", "x")).otherwise(0.0).alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    k = len(cols)
    ordered = [(a, b, min(a, b), max(a, b)) for a in range(k) for b in range(k)]
    spine = df.sparkSession.createDataFrame(ordered, "a int, b int, i int, j int")
    # Both sides are bounded by the number of columns (k * k and k (k + 1) / 2 rows).
    m = spine.join(F.broadcast(moments), ["i", "j"], "left")
    r = F.when(F.col("i") == F.col("j"), F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.lit(1.0))).otherwise(
        pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    )
    names = F.array(*[F.lit(c) for c in cols])
    return (
        m.coalesce(1)
        .sortWithinPartitions("a", "b")
        .select(
            F.element_at(names, F.col("a") + 1).alias("col_x"),
            F.element_at(names, F.col("b") + 1).alias("col_y"),
            r.cast("double").alias("r"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def _fit_moments(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One row per predictor with n, means, Sxx, Syy, Sxy, min and max of x (rows with both present)."""
    aggs = []
    for i, x in enumerate(xs):
        yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
        both = yy.isNotNull() & xx.isNotNull()
        aggs += [
            F.regr_count(yy, xx).alias(f"_n{i}"),
            F.regr_avgx(yy, xx).alias(f"_mx{i}"),
            F.regr_avgy(yy, xx).alias(f"_my{i}"),
            F.when(F.min(F.when(both, xx)) < F.max(F.when(both, xx)), F.regr_sxx(yy, xx)).otherwise(0.0).alias(f"_sxx{i}"),
            F.regr_syy(yy, xx).alias(f"_syy{i}"),
            F.regr_sxy(yy, xx).alias(f"_sxy{i}"),
            F.min(F.when(both, xx)).alias(f"_lo{i}"),
            F.max(F.when(both, xx)).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(x).alias("predictor"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_mx{i}").alias("mean_x"),
            F.col(f"_my{i}").alias("mean_y"),
            F.col(f"_sxx{i}").alias("sxx"),
            F.col(f"_syy{i}").alias("syy"),
            F.col(f"_sxy{i}").alias("sxy"),
            F.col(f"_lo{i}").alias("x_min"),
            F.col(f"_hi{i}").alias("x_max"),
        )
        for i, x in enumerate(xs)
    ]
    return one.select(F.inline(F.array(*structs)))


def _with_line(m: DataFrame) -> DataFrame:
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return m.withColumn("slope", slope).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))


def linear_fits(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Ordinary least-squares ``y = intercept + slope * x`` for each predictor separately.

    Columns: ``predictor, n, slope, intercept``; slope and intercept are NULL
    when n < 2 or the predictor is constant.
    """
    return _with_line(_fit_moments(df, y, xs)).select("predictor", "n", "slope", "intercept")


def linear_fit_band(df: DataFrame, y: str, xs: Sequence[str], points: int = 80, level_t=t975) -> DataFrame:
    """Fitted line and 95% confidence band of the mean on an even grid from min to max x.

    ``lower, upper = fit -/+ t * s * sqrt(1/n + (x - mean_x)^2 / Sxx)`` with
    ``s^2 = (Syy - Sxy^2 / Sxx) / (n - 2)``.  The grid is generated from the
    one-row-per-predictor moments, so its size is ``points`` per predictor.
    """
    m = _with_line(_fit_moments(df, y, xs))
    grid = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    step = (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    x = F.col("x_min") + F.col("point").cast("double") * step
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    fit = F.when(ok, F.col("intercept") + F.col("slope") * F.col("_x"))
    s2 = F.greatest((F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2), F.lit(0.0))
    half = level_t(F.col("n") - 2) * F.sqrt(s2) * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("_x") - F.col("mean_x"), 2) / F.col("sxx")
    )
    band_ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    out = grid.withColumn("_x", x).withColumn("fit", fit).withColumn("_half", F.when(band_ok, half))
    return out.select(
        "predictor",
        F.col("point").cast("int").alias("point"),
        F.col("_x").alias("x"),
        "fit",
        (F.col("fit") - F.col("_half")).alias("lower"),
        (F.col("fit") + F.col("_half")).alias("upper"),
    )
