"""Review of flagged yields: which are failures of the harvest, which are right, and which are errors of entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.clean import quality_flag
from furrow.plans.crops import read_raw
from furrow.session import run_dir
from furrow.sources.tables import replace_table


def resolve_yields(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Every raw row with the right yield in place.

    A flagged yield is compared with production / area.  ``yield`` becomes that
    figure where the two disagree by more than ``tolerance`` of it, and stays as
    it is in all other rows, undecided ones included.  The column is a double,
    as a recomputed yield may exceed the range of the stored type.  Added:
    ``stored_yield, data_quality_flag, computed_yield, verdict``; the verdict of
    rows without a flag is null.
    """
    computed = F.when(
        (F.col("area") > 0) & (F.col("production") >= 0), F.col("production").cast("double") / F.col("area").cast("double")
    )
    stored, right = F.col("stored_yield").cast("double"), F.col("computed_yield")
    verdict = (
        F.when(F.col("data_quality_flag") == "clean", F.lit(None))
        .when(right.isNull(), "undecided")
        .when((stored == 0) & (F.col("production") == 0), "crop_failure")
        .when(F.abs(stored - right) <= F.lit(tolerance) * right, "confirmed")
        .otherwise("entry_error")
    )
    return (
        raw.withColumns({"stored_yield": F.col("yield"), "data_quality_flag": quality_flag("yield"), "computed_yield": computed})
        .withColumn("verdict", verdict)
        .withColumn("yield", F.when(F.col("verdict") == "entry_error", right).otherwise(stored))
    )


def flagged_resolution_job(raw: DataFrame, target: str) -> DataFrame:
    """Write :func:`resolve_yields` as the table at ``target``; returns its flagged rows with their verdicts."""
    flagged = replace_table(resolve_yields(raw), target).where(F.col("data_quality_flag") != "clean")
    return flagged.select(
        "id",
        "data_quality_flag",
        F.col("stored_yield").alias("yield"),
        "computed_yield",
        "verdict",
        F.when(F.col("verdict") != "undecided", F.col("yield")).alias("resolved_yield"),
    )


def crop_flagged_resolution(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Resolve the raw table's flagged yields into ``target`` (a new run folder by default)."""
    return flagged_resolution_job(read_raw(spark, tables_dir), target or run_dir(spark, "crop_yield_resolved"))
