"""Hand-computed edge cases for the semantic decisions behind the operators."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from furrow.functions.quantiles import exact_quantiles
from furrow.operators import clean, outliers, profile, stats, summarize
from furrow.plans import crop_eda, crops, menu
from furrow.sources.tables import read_csv, write_csv

from helpers import approx

RAW_DDL = (
    "id bigint, crop string, crop_year int, season string, state string, area decimal(15,2), production bigint, "
    "annual_rainfall decimal(10,2), fertilizer decimal(15,2), pesticide decimal(15,2), yield decimal(15,6), "
    "created_at timestamp"
)
T0 = dt.datetime(2021, 2, 1, 12, 0, 0)


def raw_rows(spark, rows):
    """Raw crop rows from (crop, year, season, state, area, production, yield) tuples; ids in order."""
    full = [
        (i + 1, c, y, s, st, None if a is None else Decimal(str(a)), p, Decimal("1000.00"), Decimal("10.00"),
         Decimal("1.00"), None if yl is None else Decimal(str(yl)), T0)
        for i, (c, y, s, st, a, p, yl) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW_DDL)


def yields(spark, values):
    return raw_rows(spark, [("Rice", 2000, "Kharif", "A", 1.0, 1, v) for v in values])


def test_flags_first_match_and_null_is_clean(spark):
    raw = yields(spark, [0, 1000, "1000.000001", -1, None])
    got = [r.data_quality_flag for r in crops.clean_crop_yield(raw).orderBy("id").collect()]
    assert got == ["zero_yield", "clean", "extreme_value", "outlier", "clean"]


def test_flagged_export_uses_declared_order(spark):
    raw = yields(spark, [2000, 0, -3, 5])
    got = [r.data_quality_flag for r in crops.export_flagged(raw).collect()]
    assert got == ["outlier", "zero_yield", "extreme_value"]


def test_quartiles_and_deviations(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    q = exact_quantiles(df, ["x"]).first()
    assert (q.q1, q.median, q.q3) == (1.75, 2.5, 4.75)
    s = profile.column_stats(df, ["x"]).first()
    assert approx(s.std_samp, 4.0824829046, rel=1e-9)
    assert approx(s.std_pop, 3.5355339059, rel=1e-9)


def test_positive_fences_count_all_rows(spark):
    raw = yields(spark, [-5, 0, 1, 2, 3, 10])
    r = crops.iqr_bounds_report(raw).first()
    assert (r.lower_bound, r.upper_bound, r.outlier_count) == (-2.75, 9.25, 2)
    df = spark.createDataFrame([(float(v),) for v in [-5, 0, 1, 2, 3, 10]], "x double")
    f = outliers.iqr_fences(df, "x").first()
    assert (f.lower, f.upper) == (-3.5, 6.5)


def test_bounds_without_positive_yield(spark):
    r = crops.iqr_bounds_report(yields(spark, [0, -1, None])).first()
    assert (r.lower_bound, r.upper_bound, r.outlier_count) == (None, None, 0)


def test_iqr_flag_keeps_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, yield double")
    got = {r.id: r.is_outlier for r in outliers.iqr_flag(df, "yield", ["id"]).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: None}


def test_zscore_of_lone_one_among_zeros(spark):
    df = spark.createDataFrame([(i, 0.0) for i in range(10)] + [(10, 1.0)], "row_no long, v double")
    z = outliers.zscores(df, ["v"]).where("row_no = 10").first().z_v
    assert approx(z, 3.1622776601683795)
    flagged = outliers.zscores(df, ["v"]).where(outliers.any_beyond(["z_v"], 3.0)).count()
    assert flagged == 1


def test_constant_column_gives_null_score_and_correlation(spark):
    df = spark.createDataFrame([(i, 5.0, float(i)) for i in range(6)], "row_no long, c double, x double")
    assert outliers.zscores(df, ["c"]).where(F.col("z_c").isNotNull()).count() == 0
    m = {(r.col_x, r.col_y): r.r for r in stats.correlation_matrix(df, ["c", "x"]).collect()}
    assert m[("c", "x")] is None and m[("c", "c")] is None and m[("x", "x")] == 1.0


def test_ratios_with_zero_divisor(spark):
    df = spark.createDataFrame([(5, 0, 1.0), (0, 0, 0.0), (5, 50, 2.0), (None, 10, 1.0)], "protein long, calories long, total_fat double")
    got = [r.protein_per_100cal for r in menu.nutrient_ratios(df).collect()]
    assert got[0] == math.inf and got[1] is None and approx(got[2], 10.0) and got[3] is None
    nulls = [r.protein_per_100cal for r in menu.nutrient_ratios(df, on_zero="null").collect()]
    assert nulls[0] is None


def test_padded_seasons(spark):
    raw = raw_rows(spark, [("Rice", 2000, s, "A", 1.0, 1, 1) for s in ["Rabi", "Rabi  ", "Rabi\t"]])
    audit = {r.season: r.length for r in crops.season_length_audit(raw).collect()}
    assert audit == {"Rabi": 4, "Rabi  ": 6, "Rabi\t": 5}
    counts = {r.season: r.frequency for r in crops.season_counts(raw).collect()}
    assert counts == {"Rabi": 2, "Rabi\t": 1}


def test_byte_length_of_accented_label(spark):
    raw = raw_rows(spark, [("Rice", 2000, "é ", "A", 1.0, 1, 1)])
    assert crops.season_length_audit(raw).first().length == 3


def test_most_frequent_value_tie_goes_to_first_seen(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a"), (4, "b")], "row_no long, s string")
    r = profile.describe_strings(df, ["s"], "row_no").first()
    assert (r["count"], r["unique"], r.top, r.freq) == (4, 2, "b", 2)


def test_null_counts_as_a_value_only_in_cardinality(spark):
    raw = raw_rows(spark, [(c, 2000, "Kharif", "A", 1.0, 1, 1) for c in ["a", "a", None]])
    assert crops.quality_overview(raw).first().unique_crops == 1
    assert crop_eda.cardinality_summary(crops.crop_data(raw)).first().unique_crops == 2


def test_identical_rows_with_a_null(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "x", None)], "row_no long, a string, b double")
    marks = [r.is_duplicate for r in profile.mark_duplicates(df, "row_no").orderBy("row_no").collect()]
    assert marks == [False, True, True]
    assert profile.count_duplicates(df, ["a", "b"]).first().duplicate_count == 2
    raw = raw_rows(spark, [(None, 2000, "Kharif", "A", 1.0, 1, 1)] * 3)
    assert crops.duplicate_keys(raw).first().duplicate_count == 3


def test_header_normalisation_and_collisions(spark):
    assert clean.normalize_header("Total Fat (% Daily Value)") == "total_fat__daily_value"
    assert clean.normalize_header(clean.normalize_header("Total Fat (% Daily Value)")) == "total_fat__daily_value"
    df = spark.createDataFrame([(1, 2)], "`Total Fat` long, `total_fat` long")
    with pytest.raises(ValueError):
        clean.normalize_headers(df)


def test_group_threshold(spark):
    raw = raw_rows(spark, [("small", 2000, "Kharif", "A", 1.0, 1, 500)] * 9 + [("big", 2000, "Kharif", "A", 1.0, 1, 1)] * 10)
    assert [r.crop for r in crops.top_crops_clean(raw).collect()] == ["big"]


def test_csv_round_trip_keeps_padding_and_null(spark, scratch_dir):
    df = spark.createDataFrame([("a  ", 1), (None, 2)], "s string, n int")
    path = write_csv(df, os.path.join(scratch_dir, "out"))
    back = read_csv(spark, path, schema=df.schema).orderBy("n").collect()
    assert [r.s for r in back] == ["a  ", None]


def test_empty_frame(spark):
    raw = raw_rows(spark, []).where("false")
    assert crops.yield_distribution(raw).first().total_records == 0
    assert crops.yield_distribution(raw).first().min_yield is None
    data = crops.crop_data(raw)
    assert crop_eda.iqr_outlier_rate(data).first().outlier_percent is None
    assert crop_eda.iqr_outlier_summary(data).first()["count"] == 0
    six = crop_eda.six_number_summary(data).collect()
    assert len(six) == 7 and all(r.min is None and r.missing == 0 for r in six)
    assert crop_eda.yield_histogram(data).count() == 0
    assert crop_eda.key_findings(data).first().top_state is None
    assert summarize.grouped_summary(data, "season", "yield").count() == 0


def test_apply_schema_casts_and_reports(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    df = spark.createDataFrame([("1.7", "Rice", "Kharif"), ("x", "y" * 101, "Monsoon"), (None, None, None)], "production string, crop string, season string")
    schema = StructType([StructField("crop", StringType()), StructField("season", StringType()), StructField("production", LongType()), StructField("area", StringType())])
    out = clean.apply_schema(df, schema, {"crop": 100}, {"season": ["Kharif", "Rabi"]}).collect()
    assert out[0].production == 2 and out[0].schema_violations == []
    assert out[1].production is None
    assert sorted(out[1].schema_violations) == ["crop:too_long", "production:not_castable", "season:not_allowed"]
    assert out[2].schema_violations == [] and out[2].area is None


def test_audit_columns_and_file_order(spark, scratch_dir):
    from furrow.sources.tables import add_audit_columns

    df = spark.createDataFrame([(c,) for c in "dcba"], "v string")
    path = write_csv(df.coalesce(1), os.path.join(scratch_dir, "in"))
    back = read_csv(spark, path, order_col="row_order")
    assert [r.v for r in back.orderBy("row_order").collect()] == list("dcba")
    audited = add_audit_columns(back, ["row_order"], now=T0).orderBy("id").collect()
    assert [(r.id, r.v) for r in audited] == [(1, "d"), (2, "c"), (3, "b"), (4, "a")]
    assert audited[0].created_at == T0
