"""One spelling for crop, season and state labels that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.crops import LABELS, read_raw
from furrow.session import run_dir

# Rows with the same label are dealt over so many keys when they are joined.
_SALTS = 16


def tidy(label: Column) -> Column:
    """Every run of Unicode white space as one space, and none at either end."""
    return F.trim(F.regexp_replace(label, r"\p{IsWhite_Space}+", " "))


def standard_spellings(raw: DataFrame) -> DataFrame:
    """``column, label, standard, row_count`` for each distinct label as stored.

    The standard is the tidy spelling that most rows have, the smaller one if two
    are as frequent.  Missing labels have no row.
    """
    labels = raw.select(*LABELS).unpivot([], LABELS, "column", "label").where("label is not null")
    counted = labels.groupBy("column", "label").agg(F.count("*").alias("row_count"))
    named = counted.withColumn("_tidy", tidy(F.col("label"))).withColumn("_name", F.lower("_tidy"))
    spellings = named.groupBy("column", "_name", "_tidy").agg(F.sum("row_count").alias("_rows"))
    best = spellings.groupBy("column", "_name").agg(F.min(F.struct(-F.col("_rows"), "_tidy")).alias("_best"))
    chosen = named.join(best, ["column", "_name"])
    return chosen.select("column", "label", F.col("_best._tidy").alias("standard"), "row_count")


def with_standard_labels(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Every row of ``raw`` with its labels replaced by their standard; missing ones stay missing."""
    rows = raw.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))
    for name in LABELS:
        changed = spellings.where((F.col("column") == name) & (F.col("label") != F.col("standard")))
        changed = changed.select(F.col("label").alias(name), F.col("standard").alias("_standard"), salts.alias("_salt"))
        rows = rows.join(changed, [name, "_salt"], "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return rows.select(raw.columns)


def standard_labels_job(raw: DataFrame, folder: str) -> DataFrame:
    """Write the spellings and the standardised table below ``folder``; returns the spellings as written."""
    spark = raw.sparkSession
    standard_spellings(raw).write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")
    with_standard_labels(raw, spellings).write.parquet(f"{folder}/crop_yield_standard")
    return spellings


def crop_standard_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the crop table with one standard spelling per label, and return which label became which."""
    return standard_labels_job(read_raw(spark, tables_dir), run_dir(spark, "standard_labels"))
