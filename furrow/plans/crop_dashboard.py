"""The table behind a dashboard: totals of the clean crop rows at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.crops import clean_rows, read_raw

DIMENSIONS = ["crop_year", "season", "state", "crop"]


def dashboard_cube(raw: DataFrame) -> DataFrame:
    """Records, area, production and mean yield for each subset of the dimensions and each combination in it.

    ``level`` names the subset, so that a missing value can be told from a
    subtotal.  Rows are summed once at the finest level; only those sums are
    repeated for the sixteen levels.
    """
    finest = clean_rows(raw).groupBy(*DIMENSIONS).agg(
        F.count("*").alias("records"),
        F.sum("area").alias("total_area"),
        F.sum("production").alias("total_production"),
        F.sum("yield").alias("_yields"),
        F.count("yield").alias("_known"),
    )
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    totals = finest.cube(*DIMENSIONS).agg(
        named.alias("level"),
        F.sum("records").alias("records"),
        F.sum("total_area").cast("decimal(25,2)").alias("total_area"),
        F.sum("total_production").alias("total_production"),
        F.try_divide(F.sum("_yields").cast("double"), F.sum("_known")).alias("avg_yield"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return totals.select(level.alias("level"), *DIMENSIONS, "records", "total_area", "total_production", "avg_yield")


def crop_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per combination of year, season, state and crop, subtotals included."""
    return dashboard_cube(read_raw(spark, tables_dir))
