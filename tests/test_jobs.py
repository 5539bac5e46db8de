"""The whole jobs: files written, tables replaced, and row-level results checked by brute force."""

import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from furrow.plans import crop_eda, crops, menu


def test_eda_job_writes_reports_and_chart_tables(spark, sf001, scratch_dir):
    raw = crops.read_raw(spark, sf001)
    findings = crop_eda.eda_job(raw, scratch_dir).collect()
    assert len(findings) == 1
    for report in ["seasonal_summary", "top_states", "top_crops"]:
        files = glob.glob(os.path.join(scratch_dir, "reports", report, "part-*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            header = fh.readline().strip()
        assert header.split(",")[0] in ("season", "state", "crop")
    charts = sorted(os.listdir(os.path.join(scratch_dir, "charts")))
    assert len(charts) == 10


def test_seasonal_report_writes_na_for_null(spark, sf001, scratch_dir):
    raw = crops.read_raw(spark, sf001)
    crop_eda.eda_job(raw, scratch_dir)
    text = open(glob.glob(os.path.join(scratch_dir, "reports", "seasonal_summary", "part-*.csv"))[0]).read()
    expected_null = crop_eda.seasonal_summary(crops.crop_data(raw)).where(F.col("season").isNull()).count() > 0
    assert ("\nNA," in text) == expected_null


def test_clean_table_job_replaces_the_table(spark, sf001, scratch_dir):
    raw = crops.read_raw(spark, sf001)
    target = os.path.join(scratch_dir, "cleaned")
    first = crops.clean_table_job(raw.limit(10), target).count()
    stored = crops.clean_table_job(raw, target)
    assert first == 10 and stored.count() == raw.count()
    assert stored.select("id").distinct().count() == raw.count()
    assert stored.where(F.col("created_at").isNull()).count() == 0


def test_nutrition_job_against_pandas(spark, sf001):
    m = menu.read_menu(spark, sf001)
    got = menu.nutrition_job(m).toPandas().set_index("row_no").sort_index()
    pdf = m.toPandas().set_index("row_no").sort_index()
    others = list(pdf.columns)
    first = pdf.reset_index().fillna("<null>").groupby(others, dropna=False)["row_no"].transform("min")
    dup = pd.Series((pdf.reset_index()["row_no"] > first).values, index=pdf.index)
    assert (got["is_duplicate"] == dup).all()
    flags = pd.Series(False, index=pdf.index)
    for c in menu.NUTRIENTS:
        x = pdf[c].astype("float64")
        sd = x.std(ddof=0)
        if sd > 0:
            flags |= ((x - x.mean()).abs() / sd > 3).fillna(False)
    assert (got["is_zscore_outlier"] == flags).all()
    assert got["is_duplicate"].sum() > 0


def test_menu_is_written_with_normalised_headers(spark, tmp_path):
    source = spark.createDataFrame([(1, 2.5)], "`Row No` long, `Total Fat (% Daily Value)` double")
    folder = str(tmp_path / "tables")
    source.write.parquet(f"{folder}/menu_items.parquet")
    mapping = menu.menu_normalize_headers(spark, folder, str(tmp_path / "out")).orderBy("position")
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.columns == [r.normalised for r in mapping.collect()] == ["row_no", "total_fat__daily_value"]
    assert [tuple(r) for r in written.collect()] == [(1, 2.5)]
