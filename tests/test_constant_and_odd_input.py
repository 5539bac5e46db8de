"""Constant columns over several partitions, missing values throughout, and control characters in delivered lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.operators import outliers, profile, stats
from furrow.plans import crop_feed, crops


def test_a_constant_column_has_no_scores(spark):
    df = spark.range(0, 1592, 1, 4).select("id", F.lit(3.3).alias("x"))
    assert outliers.zscores(df, ["x"]).where("z_x is not null").count() == 0


def test_a_constant_column_has_no_correlation_or_fit(spark):
    df = spark.range(0, 196, 1, 4).select(F.col("id").cast("double").alias("y"), F.lit(0.1).alias("x"))
    assert {(r.col_x, r.col_y): r.r for r in stats.correlation_matrix(df, ["x", "y"]).collect()}[("x", "y")] is None
    assert stats.linear_fits(df, "y", ["x"]).first().slope is None
    assert stats.linear_fit_band(df, "y", ["x"]).where("fit is not null").count() == 0


def test_flags_keep_every_row_without_any_value(spark):
    df = spark.range(5).select("id", F.lit(None).cast("double").alias("v"))
    assert [r.is_outlier for r in outliers.iqr_flag(df, "v", ["id"]).collect()] == [None] * 5


def test_cardinality_of_no_rows_is_zero(spark):
    df = spark.createDataFrame([], "crop string, crop_year int")
    assert profile.cardinality_summary(df, ["crop"], "crop_year").first().unique_crop == 0


@pytest.mark.parametrize("sign", ["\r", "\u0085", "\u2028"])
def test_line_signs_in_delivered_lines(spark, sign):
    rest = ",Rabi,State,1.00,5,100.00,1.00,1.00,2.5"
    rows = [("f", 2, f'"Ri{sign}ce",2000{rest}', dt.datetime(2021, 1, 1)), ("f", 3, f"Rice,2000{sign}{rest}", dt.datetime(2021, 1, 1))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp")
    got = {r.line_no: r for r in crop_feed.classify(lines).collect()}
    assert got[2].reason is None and got[2].crop == f"Ri{sign}ce"
    assert got[3].reason == "bad_number"


def test_a_failed_cleaning_run_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/cleaned"
    spark.range(3).write.parquet(target)
    raw = spark.createDataFrame([], crops.RAW_SCHEMA)
    unbalanced = spark.createDataFrame([(False,)], "balanced boolean")
    monkeypatch.setattr(crops, "clean_reconcile", lambda *tables: unbalanced)
    with pytest.raises(RuntimeError):
        crops.clean_table_job(raw, target)
    assert spark.read.parquet(target).count() == 3
