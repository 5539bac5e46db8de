"""How complete each crop year was at the end of every load month, from stored counts that merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import trim_spaces
from furrow.plans.crops import LABELS, read_raw
from furrow.session import run_dir

# Base-2 logarithm of a sketch's buckets: a standard error of 0.8% in at most 16 KB.
SKETCH_SIZE = 14


def load_counts(rows: DataFrame) -> DataFrame:
    """Per crop year and month of loading (UTC): ``new_rows`` and a sketch of the returns among them.

    A return is a crop, season and state, trimmed; null is a value of its own.
    Rows without a time of loading belong to no month and are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    # The hash skips nulls, so each label comes with a mark that says whether it is one.
    parts = [part for c in LABELS for part in (trim_spaces(c), F.col(c).isNull())]
    return (
        rows.where(F.col("created_at").isNotNull())
        .groupBy("crop_year", F.trunc(day, "MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_rows"), F.hll_sketch_agg(F.xxhash64(*parts), SKETCH_SIZE).alias("returns"))
    )


def record_load(rows: DataFrame, store: str, load: str | None = None) -> None:
    """Add the counts of newly loaded rows to ``store``; rows recorded earlier aren't read.

    A load that has a name can be recorded only once: a second attempt fails.
    """
    load_counts(rows).write.parquet(f"{store}/load={load or uuid.uuid4().hex}")


def reporting_progress(spark: SparkSession, store: str) -> DataFrame:
    """``crop_year, month, new_rows, rows_so_far, returns_so_far`` from the stored counts of all loads.

    The number of distinct returns is an estimate.  It never falls from a month
    to the next and never exceeds the number of rows.  A window holds the
    months of one crop year.
    """
    months = spark.read.parquet(store).groupBy("crop_year", "month").agg(
        F.sum("new_rows").alias("new_rows"), F.hll_union_agg("returns").alias("returns")
    )
    so_far = Window.partitionBy("crop_year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = months.select(
        "crop_year",
        "month",
        "new_rows",
        F.sum("new_rows").over(so_far).alias("rows_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("returns").over(so_far)).alias("_returns"),
    )
    returns = F.least(F.max("_returns").over(so_far), F.col("rows_so_far"))
    return counted.select("crop_year", "month", "new_rows", "rows_so_far", returns.alias("returns_so_far"))


def crop_reporting_progress(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Record the raw table as one load in ``store`` (a new run folder by default) and report from it."""
    store = store or run_dir(spark, "crop_reporting_progress")
    record_load(read_raw(spark, tables_dir), store)
    return reporting_progress(spark, store)
