"""Versions of crop returns: which figures were in force when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.clean import trim_strings
from furrow.plans.crops import LABELS, MEASURES, read_raw

RETURN = ["crop", "crop_year", "season", "state"]


def return_history(raw: DataFrame) -> DataFrame:
    """One row per version of a return, a return being a crop, year, season and state (labels trimmed).

    A row opens a version when its measures differ from those in force.  Of rows
    loaded at the same time only the one with the greatest id counts.  All steps
    share one shuffle and one sort.
    """
    in_turn = Window.partitionBy(*RETURN).orderBy("created_at", "id")
    rows = trim_strings(raw.select("id", *RETURN, *MEASURES, "created_at"), LABELS)
    following = rows.withColumn("_next", F.lead("created_at").over(in_turn))
    counted = following.where(F.col("_next").isNull() | (F.col("_next") != F.col("created_at")))
    figures = F.struct(*MEASURES)
    opened = counted.withColumn("_before", F.lag(figures).over(in_turn)).where(~figures.eqNullSafe(F.col("_before")))
    return opened.select(
        *RETURN,
        F.row_number().over(in_turn).alias("version"),
        "id",
        *MEASURES,
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(in_turn).alias("valid_to"),
    )


def crop_return_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_history(read_raw(spark, tables_dir))
