"""Plan shape (no Python in any query, filters at the scan) and whole-table properties."""

import math

import pytest
from pyspark.sql import functions as F

from furrow.functions.quantiles import exact_quantiles
from furrow.plans import crop_eda, crops, menu

from helpers import query_function

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]
PLAIN_QUERIES = [
    "crop_quality_overview", "crop_flag_summary", "crop_top_crops_clean", "crop_export_flagged", "crop_duplicate_keys",
    "crop_year_coverage", "crop_trim_effect", "crop_iqr_flag", "crop_corr_complete", "crop_linear_fit_band",
    "crop_scatter_density", "crop_seasonal_summary", "crop_eda_summary", "crop_feed_delivery_summary",
    "menu_describe_strings", "menu_corr_pairwise", "menu_pair_grid", "menu_nutrition_job", "menu_category_sugar_ranked",
    "crop_state_yearly_trend", "crop_year_coverage_approx", "crop_feed_quarantine",
]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = executed_plan(query_function(name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_clean_filter_and_projection_reach_the_scan(spark, sf001):
    plan = executed_plan(crops.crop_top_crops_clean(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [Or(IsNull(yield)" in scan
    assert "ReadSchema: struct<crop:string,yield:decimal(15,6)>" in scan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = executed_plan(crops.crop_zero_yield_sample(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_distributed_quantiles_never_use_a_single_partition(spark, sf001):
    data = crops.crop_data(crops.read_raw(spark, sf001))
    q = exact_quantiles(data, ["yield", "area"])
    plan = executed_plan(q)
    assert "SinglePartition" not in plan and "percentile(" not in plan


def test_cleaning_keeps_every_row_and_exports_split_the_table(spark, sf001):
    raw = crops.read_raw(spark, sf001)
    n = raw.count()
    assert crops.clean_crop_yield(raw).count() == n
    assert crops.export_clean(raw).count() + crops.export_flagged(raw).count() == n
    rec = crops.clean_reconcile(raw).first()
    assert rec.balanced and rec.raw_rows == n


def test_bin_counts_sum_to_the_values(spark, sf001):
    data = crops.crop_data(crops.read_raw(spark, sf001))
    values = data.where(F.col("yield").isNotNull()).count()
    assert crop_eda.yield_histogram(data).agg(F.sum("count")).first()[0] == values
    m = menu.read_menu(spark, sf001)
    h = menu.histograms(m).groupBy("column").agg(F.sum("count").alias("s")).collect()
    nonnull = m.select([F.count(c).alias(c) for c in menu.numeric_columns(m)]).first().asDict()
    assert {r.column: r.s for r in h} == nonnull


def test_correlation_is_symmetric(spark, sf001):
    rows = {(r.col_x, r.col_y): (r.r, r.n) for r in menu.menu_corr_pairwise(spark, sf001).collect()}
    for (a, b), (r, n) in rows.items():
        r2, n2 = rows[(b, a)]
        assert n == n2 and (r is None and r2 is None or abs(r - r2) < 1e-12)


def test_repartitioning_changes_nothing(spark, sf001):
    raw = crops.read_raw(spark, sf001)
    data = crops.crop_data(raw)
    a = {r.variable: r for r in crop_eda.six_number_summary(data).collect()}
    b = {r.variable: r for r in crop_eda.six_number_summary(crops.crop_data(raw.repartition(13, "crop"))).collect()}
    for k in a:
        for f in ["min", "q1", "median", "q3", "max", "missing"]:
            assert a[k][f] == b[k][f]
        assert abs(a[k]["mean"] - b[k]["mean"]) <= 1e-9 * max(1.0, abs(a[k]["mean"]))


def test_key_findings_agree_with_the_reports(spark, sf001):
    data = crops.crop_data(crops.read_raw(spark, sf001))
    k = crop_eda.key_findings(data).first()
    assert k.top_season == crop_eda.seasonal_summary(data).first().season
    assert k.top_state == crop_eda.top_states_detailed(data).first().state
    assert k.top_crop == crop_eda.top_crops_detailed(data).first().crop
    assert k.total_records == data.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_year_coverage_stays_within_ten_percent(spark, data_root, folder):
    raw = crops.read_raw(spark, f"{data_root}/{folder}")
    exact = {r.crop_year: r for r in crops.year_coverage(raw).collect()}
    approx_rows = crops.year_coverage_approx(raw).collect()
    assert sorted(exact, key=lambda y: (y is not None, y)) == [r.crop_year for r in approx_rows]
    for r in approx_rows:
        e = exact[r.crop_year]
        assert r.records == e.records
        for c in ["states_covered", "crops_covered"]:
            assert (r[c] == 0) == (e[c] == 0)
            assert r[c] <= r.records
            assert abs(r[c] - e[c]) <= round(0.1 * e[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_are_observed_values_of_nearby_rank(spark, data_root, folder):
    raw = crops.read_raw(spark, f"{data_root}/{folder}")
    values = {}
    for r in crops.clean_rows(raw).select("crop", F.col("yield").cast("double").alias("y")).collect():
        if r.y is not None:
            values.setdefault(r.crop, []).append(r.y)
    got = crops.yield_quantiles_approx(raw).collect()
    assert sorted(values, key=lambda c: (c is None, c)) == sorted((r.crop for r in got), key=lambda c: (c is None, c))
    for r in got:
        ys = sorted(values[r.crop])
        n = len(ys)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, y in enumerate(ys) if y == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
