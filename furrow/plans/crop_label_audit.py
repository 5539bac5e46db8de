"""What the audit counts when labels compare as in a database that ignores case and accents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import trim_spaces
from furrow.plans.crops import LABELS, read_raw

# The Unicode root collation without case and accents; spaces and punctuation still count.
LOOSE = "UNICODE_CI_AI"
MEASURES = ["unique_crops", "unique_states", "unique_seasons", "season_groups", "duplicate_keys"]


def _counts(measure: Column, exact: Column, loose: Column) -> list[Column]:
    return [measure.alias("measure"), exact.cast("long").alias("exact_count"), loose.cast("long").alias("source_count")]


def label_comparison(raw: DataFrame, collation: str = LOOSE) -> DataFrame:
    """Distinct labels and duplicate keys, compared exactly and under ``collation``: ``measure, exact_count, source_count``.

    Always five rows.  Unique labels are non-null and taken as stored; seasons
    that are grouped, and keys, are trimmed first and null is a value of its
    own.  Only distinct labels and keys are compared under the collation.
    """
    stored = F.array(
        F.struct(F.lit("unique_crops").alias("measure"), F.col("crop").alias("label")),
        F.struct(F.lit("unique_states").alias("measure"), F.col("state").alias("label")),
        F.struct(F.lit("unique_seasons").alias("measure"), F.col("season").alias("label")),
        F.struct(F.lit("season_groups").alias("measure"), trim_spaces("season").alias("label")),
    )
    labels = raw.select(F.inline(stored)).where("label is not null or measure = 'season_groups'").distinct()
    by_label = labels.groupBy("measure", F.collate("label", collation)).agg(F.count(F.lit(1)).alias("n"))

    keys = raw.groupBy("crop_year", *[trim_spaces(c).alias(c) for c in LABELS]).agg(F.count(F.lit(1)).alias("n"))
    loose_keys = keys.groupBy("crop_year", *[F.collate(c, collation).alias(c) for c in LABELS]).agg(
        F.count_if(F.col("n") > 1).alias("exact"), F.sum("n").alias("n")
    )
    none = raw.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    rows = (
        none.select(*_counts(F.col("measure"), F.lit(0), F.lit(0)))
        .union(by_label.select(*_counts(F.col("measure"), F.col("n"), F.lit(1))))
        .union(loose_keys.select(*_counts(F.lit("duplicate_keys"), F.col("exact"), F.col("n") > 1)))
    )
    return rows.groupBy("measure").agg(F.sum("exact_count").alias("exact_count"), F.sum("source_count").alias("source_count"))


def crop_label_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_comparison(read_raw(spark, tables_dir))
