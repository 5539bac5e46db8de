"""Yield forecasts: a fair naive forecast, a model that is no worse, and no glance at the year to come."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.plans import crop_forecast, crops


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_or_equal_the_median(spark, data_root, scratch_dir, scale):
    raw = crops.read_raw(spark, os.path.join(data_root, scale))
    got = crop_forecast.yield_forecast(raw, os.path.join(scratch_dir, "model")).toPandas()
    rows = crops.clean_rows(raw).select("id", "crop", "crop_year", F.col("yield").cast("double").alias("y")).toPandas()
    latest = rows.crop_year.max()
    assert sorted(got.id) == sorted(rows.id[rows.crop_year == latest])
    earlier = rows[(rows.crop_year < latest) & rows.y.notna()]
    medians = earlier.groupby("crop", dropna=False).y.median()
    expected = [medians.get(c, earlier.y.median()) if c is not None else medians[medians.index.isna()].iloc[0] for c in got.crop]
    assert np.allclose(got.naive_yield, expected) and (got.predicted_yield > 0).all()
    known = got[got["yield"].notna()]
    error = lambda name: np.abs(np.log(known[name] / known["yield"].astype(float))).mean()
    assert error("predicted_yield") <= 1.01 * error("naive_yield")


def test_the_coming_year_changes_no_forecast(spark, sf001, scratch_dir):
    raw = crops.read_raw(spark, sf001)
    latest = raw.agg(F.max("crop_year")).first()[0]
    changed = F.when((F.col("crop_year") == latest) & crops.is_clean(F.col("yield")), F.lit(Decimal("7.5"))).otherwise(F.col("yield"))
    other = raw.withColumn("yield", changed.cast("decimal(15,6)")).withColumn("production", F.col("production") + 1)
    one, two = (
        {r.id: (r.naive_yield, r.predicted_yield) for r in crop_forecast.yield_forecast(t, os.path.join(scratch_dir, n)).collect()}
        for t, n in ((raw, "one"), (other, "two"))
    )
    assert one == two


def test_odd_years(spark, scratch_dir):
    row = lambda i, crop, year, y: (i, crop, year, None, None, None, None, None, None, None, y and Decimal(y), dt.datetime(2021, 1, 1))
    only = spark.createDataFrame([row(1, "a", 2000, "2"), row(2, None, 2000, None)], crops.RAW_SCHEMA)
    assert {tuple(r)[3:] for r in crop_forecast.yield_forecast(only, os.path.join(scratch_dir, "only")).collect()} == {(None, None)}
    more = only.union(spark.createDataFrame([row(3, "new", 2001, None), row(4, " a", 2001, "3")], crops.RAW_SCHEMA))
    got = {r.id: r.naive_yield for r in crop_forecast.yield_forecast(more, os.path.join(scratch_dir, "more")).collect()}
    assert got == {3: 2.0, 4: 2.0}
    assert crop_forecast.yield_forecast(only.limit(0), os.path.join(scratch_dir, "none")).collect() == []
