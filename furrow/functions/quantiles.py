"""Exact quantiles without sorting the rows or gathering a group into one task.

Spark's ``percentile`` aggregate keeps every value of a group in one buffer,
and an ungrouped percentile ends in a single final task.  At scale one hot
group (or the whole table) would then have to fit one executor.  The helper
here computes the same numbers -- linear interpolation at rank ``(n - 1) p``
of the sorted values, repeats counted -- in two passes over the rows:

1. a mergeable sketch per group and column gives a bracket around every wanted
   quantile, several times as wide as the sketch's error;
2. values inside a bracket are counted one by one, all values between two
   brackets as one *gap*.  Both counts combine on the map side, so about one
   row in a hundred crosses the shuffle;
3. what is left is range-partitioned on ``(group, column, value)``, which
   splits a hot group over many partitions in value order, and gets a running
   count inside each slice;
4. per-slice totals (at most ``partitions + groups`` rows) give each slice's
   rank offset inside its group;
5. every value now knows the global rank range it covers; only the handful of
   values that cover a wanted rank survive and are reduced per group.

Should a wanted rank ever fall into a gap, the brackets were wrong: all values
are then counted one by one.  The result is exact either way.

The counted values are checkpointed once (step 3), because steps 4 and 5 both
read them and must agree on the partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Ranks of the sketch are off by one part in this many at most; brackets reach three such parts to either side.
_SKETCH_ACCURACY = 1000
_BRACKET_REACH = 3 / _SKETCH_ACCURACY
# Brackets of more groups than this are joined without a broadcast.
_MOST_BROADCAST_GROUPS = 100_000


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), value: str = "v") -> DataFrame:
    """Unpivot ``columns`` (as double) to ``(by..., column, value)`` rows."""
    casted = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(list(by), list(columns), "column", value)


def _counted(long: DataFrame, gk: Sequence[str]) -> DataFrame:
    """Distinct values with their number of rows."""
    return long.groupBy(*gk, "v", F.lit(False).alias("_gap")).agg(F.count(F.lit(1)).alias("_c"))


def _counted_in_brackets(long: DataFrame, gk: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Like :func:`_counted`, but values outside the brackets of ``probs`` are counted together.

    Such a gap is named by the end of the bracket below it (null for the
    lowest) and sorts right after that value.
    """
    ends = [min(1.0, max(0.0, p + side * _BRACKET_REACH)) for p in probs for side in (-1, 1)]
    sketch = F.percentile_approx("v", ends, _SKETCH_ACCURACY)
    brackets = long.groupBy(*gk).agg(sketch.alias("_ends"))
    few = len(gk) == 1
    if not few:
        brackets = materialize(brackets)
        few = brackets.count() <= _MOST_BROADCAST_GROUPS
    brackets = brackets.select(*[F.col(k).alias(f"_b_{k}") for k in gk], "_ends")
    same = [long[k].eqNullSafe(brackets[f"_b_{k}"]) for k in gk]
    held = long.join(F.broadcast(brackets) if few else brackets, same)
    pairs = range(0, len(ends), 2)
    inside = " or ".join(f"v between _ends[{i}] and _ends[{i + 1}]" for i in pairs)
    below = ", ".join(f"if(_ends[{i + 1}] < v, _ends[{i + 1}], null)" for i in pairs)
    below = f"greatest({below})" if len(probs) > 1 else below
    cells = held.select(*gk, F.expr(f"if({inside}, v, {below})").alias("v"), F.expr(f"not ({inside})").alias("_gap"))
    return cells.groupBy(*gk, "v", "_gap").agg(F.count(F.lit(1)).alias("_c"))


def _at_ranks(counted: DataFrame, gk: Sequence[str], probs: Sequence[float], parts: int) -> DataFrame:
    """Per group: ``n``, the values ``_lo<i>`` and ``_hi<i>`` around each wanted rank, and ``_missed`` if one is in a gap."""
    order = ["v", "_gap"]
    ranged = counted.repartitionByRange(parts, *gk, *order).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid", *gk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Both the slice totals and the join below read this result; materialise
    # it so that they see the same partitions.
    ranked = materialize(ranged.withColumn("_cum", F.sum("_c").over(running)))

    slices = ranked.groupBy("_pid", *gk).agg(F.max("_cum").alias("_pc"))
    before = Window.partitionBy(*gk).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(k).alias(f"_s_{k}") for k in gk],
        F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*gk)).alias("_n"),
    )
    cond = [ranked["_pid"] == slices["_s_pid"]] + [ranked[k].eqNullSafe(slices[f"_s_{k}"]) for k in gk]
    joined = ranked.join(slices, cond, "inner")

    start = F.col("_off") + F.col("_cum") - F.col("_c")
    end = F.col("_off") + F.col("_cum") - F.lit(1)
    any_hit = F.lit(False)
    aggs = [F.max("_n").alias("n"), F.max("_gap").alias("_missed")]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(p))
        for name, rank in ((f"_lo{i}", F.floor(pos)), (f"_hi{i}", F.ceil(pos))):
            hit = (start <= rank) & (rank <= end)
            any_hit = any_hit | hit
            aggs.append(F.max(F.when(hit, F.col("v"))).alias(name))
    return joined.where(any_hit).groupBy(*gk).agg(*aggs)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    num_partitions: int | None = None,
    long: DataFrame | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of several columns, optionally per group.

    Returns one row per group and column that has at least one non-null value:
    ``by..., column, n, <name> for name in probs``.  ``n`` counts non-null
    values.  Pass ``long`` (``by..., column, v``) instead of ``df``/``columns``
    when the values are already in long form; it is read twice.
    """
    gk = [*by, "column"]
    long = (to_long(df, columns, by) if long is None else long).where(F.col("v").isNotNull())
    parts = num_partitions or int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = list(probs.values())

    picked = _at_ranks(_counted_in_brackets(long, gk, wanted), gk, wanted, parts)
    if not picked.where("_missed").isEmpty():
        picked = _at_ranks(_counted(long, gk), gk, wanted, parts)

    outs = []
    for i, (name, p) in enumerate(probs.items()):
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        lov, hiv = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(hi == lo, lov).otherwise((hi - pos) * lov + (pos - lo) * hiv).alias(name))
    return picked.select(*gk, "n", *outs)
