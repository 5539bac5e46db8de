"""The distributed helpers agree with brute-force versions on awkward inputs."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions.joins import join_lookup
from furrow.functions import quantiles
from furrow.functions.quantiles import exact_quantiles
from furrow.functions.sequence import with_prefix_offsets, with_sequence
from furrow.operators import stats

PROBS = {"p0": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "p9": 0.9, "p1": 1.0}


def brute_quantile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


def test_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        v = rng.choice([None, float(rng.randint(0, 5)), rng.gauss(0, 100)])
        rows.append((g, v))
    rows.append(("single", 4.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["v"], PROBS, by=["g"], num_partitions=7).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g].n == len(vals)
        for name, p in PROBS.items():
            assert abs(got[g][name] - brute_quantile(vals, p)) < 1e-9


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-1e6, 1e6)), min_size=1, max_size=40))
def test_quantiles_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, ["v"], PROBS, num_partitions=3).collect()
    vals = [v for v in values if v is not None]
    if not vals:
        assert got == []
        return
    for name, p in PROBS.items():
        assert abs(got[0][name] - brute_quantile(vals, p)) <= 1e-9 * max(1.0, abs(brute_quantile(vals, p)))


def test_only_values_near_the_wanted_ranks_are_counted_one_by_one(spark):
    df = spark.range(200_000).select(F.lit("v").alias("column"), F.rand(5).alias("v"))
    counted = quantiles._counted_in_brackets(df, ["column"], [0.25, 0.5, 0.75]).collect()
    assert sum(r._c for r in counted) == 200_000
    assert len(counted) < 0.03 * 200_000
    assert sum(r._gap for r in counted) == 4


def test_quantiles_stay_exact_when_the_sketch_is_wrong(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SKETCH_ACCURACY", 2)  # a sketch far coarser than its brackets allow for
    values = np.random.default_rng(3).normal(size=20_000)
    got = exact_quantiles(spark.createDataFrame([(float(v),) for v in values], "v double"), ["v"], PROBS).first()
    for name, p in PROBS.items():
        assert abs(got[name] - brute_quantile(values.tolist(), p)) < 1e-12


def test_repeated_values_agree_with_the_builtin_percentile(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(500)], "v double")
    got = exact_quantiles(df, ["v"], PROBS).first()
    expected = df.select(*[F.percentile("v", p).alias(k) for k, p in PROBS.items()]).first()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in PROBS)


def test_sequence_numbers_follow_the_order_without_gaps(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 9)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k int")
    out = with_sequence(df, [F.col("k").desc_nulls_last(), "id"], "seq", start=10, num_partitions=6)
    got = [(r.seq, r.id) for r in out.collect()]
    expected_ids = [i for i, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert sorted(got) == list(zip(range(10, 10 + len(rows)), expected_ids))


def test_correlation_and_fit_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=500)
    y = 2 * x + rng.normal(size=500)
    z = rng.normal(size=500)
    z[::7] = np.nan
    rows = [(float(a), float(b), None if np.isnan(c) else float(c)) for a, b, c in zip(x, y, z)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    m = {(r.col_x, r.col_y): (r.r, r.n) for r in stats.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert abs(m[("x", "y")][0] - np.corrcoef(x, y)[0, 1]) < 1e-12
    keep = ~np.isnan(z)
    assert m[("x", "z")][1] == keep.sum()
    assert abs(m[("z", "x")][0] - np.corrcoef(x[keep], z[keep])[0, 1]) < 1e-12
    fit = stats.linear_fits(df, "y", ["x"]).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert abs(fit.slope - slope) < 1e-10 and abs(fit.intercept - intercept) < 1e-10


def test_confidence_band_closed_form(spark):
    x = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    y = np.array([1.0, 2.5, 2.9, 4.2, 5.1])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    band = {r.point: r for r in stats.linear_fit_band(df, "y", ["x"], points=5).collect()}
    slope, intercept = np.polyfit(x, y, 1)
    n = len(x)
    resid = y - (intercept + slope * x)
    s = np.sqrt((resid**2).sum() / (n - 2))
    t = 3.182446305284263  # Student t, 0.975 quantile, 3 degrees of freedom
    for p, xv in enumerate(np.linspace(1, 5, 5)):
        half = t * s * np.sqrt(1 / n + (xv - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        fit = intercept + slope * xv
        assert abs(band[p].fit - fit) < 1e-9
        assert abs(band[p].upper - (fit + half)) < 1e-9 and abs(band[p].lower - (fit - half)) < 1e-9


def test_t_quantile_series_beyond_the_table(spark):
    df = spark.createDataFrame([(1,), (30,), (31,), (100,), (1000,)], "dof int")
    got = {r.dof: r.t for r in df.select("dof", stats.t975(F.col("dof")).alias("t")).collect()}
    # Reference values of the 0.975 quantile of Student's t.
    expected = {1: 12.706204736, 30: 2.042272456, 31: 2.039513446, 100: 1.983971519, 1000: 1.962339081}
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-7


def test_prefix_offsets_match_cumulative_sums(spark):
    rows = [(f"f{i:04d}", (i * 7) % 13 + 1) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, size long")
    got = {r.name: r.offset for r in with_prefix_offsets(df, "name", "size", num_partitions=6).collect()}
    total = 0
    for name, size in sorted(rows):
        assert got[name] == total
        total += size


def test_rows_of_one_key_are_joined_in_several_tasks(spark):
    rows = spark.range(2000).selectExpr("id", "if(id < 1900, 'hot', null) as name")
    lookup = spark.createDataFrame([("hot", 1), (None, 2), ("other", 3)], "key string, value int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        on = F.col("name").eqNullSafe(F.col("key"))
        joined = join_lookup(rows, lookup, on, F.col("id"))
        assert joined.columns == ["id", "name", "key", "value"]
        assert sorted((r.id, r.value) for r in joined.collect()) == [(i, 1 if i < 1900 else 2) for i in range(2000)]
        assert re.search("hashpartitioning.*_salt", joined._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
