"""Crop-yield cleaning, validation and export.

The raw crop table holds one row per (crop, crop year, season, state) return
with six measures, as loaded.  Cleaning trims the three labels (spaces
only) and flags each row by its yield; nothing is dropped, merged, imputed or
deduplicated.  The audit queries look at the raw table before cleaning, the
validation and check queries at the cleaned rows, and the exports split the
cleaned rows into the clean analysis input and the flagged review list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from furrow.functions.expressions import trim_spaces
from furrow.operators.clean import FLAG_ORDER, flag_note, flag_position, quality_flag
from furrow.operators.outliers import iqr_fences, outside
from furrow.operators.quality import duplicate_keys as generic_duplicate_keys
from furrow.operators.quality import label_length_audit, rule_counts, value_counts, value_distribution
from furrow.session import materialize, run_dir
from furrow.sources.tables import read_table, write_csv

RAW_TABLE = "crop_yield_raw"
LABELS = ["crop", "season", "state"]
MEASURES = ["area", "production", "annual_rainfall", "fertilizer", "pesticide", "yield"]
NUMERIC = ["crop_year", *MEASURES]
DATA_COLUMNS = ["crop", "crop_year", "season", "state", *MEASURES]
EXTREME_YIELD = 1000
# The declared layout of the raw crop table.
RAW_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("crop", StringType()),
        StructField("crop_year", IntegerType()),
        StructField("season", StringType()),
        StructField("state", StringType()),
        StructField("area", DecimalType(15, 2)),
        StructField("production", LongType()),
        StructField("annual_rainfall", DecimalType(10, 2)),
        StructField("fertilizer", DecimalType(15, 2)),
        StructField("pesticide", DecimalType(15, 2)),
        StructField("yield", DecimalType(15, 6)),
        StructField("created_at", TimestampType(), False),
    ]
)


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def clean_crop_yield(raw: DataFrame) -> DataFrame:
    """Every raw row with crop, season and state trimmed, flagged by yield, with its note.

    A shuffle-free projection: ``id``, the ten data columns,
    ``data_quality_flag`` and ``cleaning_notes``.
    """
    return raw.select(
        "id",
        trim_spaces("crop").alias("crop"),
        "crop_year",
        trim_spaces("season").alias("season"),
        trim_spaces("state").alias("state"),
        *MEASURES,
        quality_flag("yield", EXTREME_YIELD).alias("data_quality_flag"),
    ).withColumn("cleaning_notes", flag_note("data_quality_flag"))


def is_clean(y: Column) -> Column:
    """The clean rule on a yield: NULL, or above 0 and at most 1000."""
    return y.isNull() | ((y > 0) & (y <= EXTREME_YIELD))


def clean_rows(raw: DataFrame) -> DataFrame:
    """The cleaned rows flagged ``clean`` (the filter reaches the Parquet scan)."""
    return clean_crop_yield(raw.where(is_clean(F.col("yield"))))


def crop_data(raw: DataFrame) -> DataFrame:
    """The analysis input: clean rows with the seven numeric columns as double, plus ``id``."""
    c = clean_rows(raw)
    return c.select(
        "id",
        "crop",
        F.col("crop_year").cast("double").alias("crop_year"),
        "season",
        "state",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def _label(name: str) -> Column:
    return F.lit(name).alias("analysis_type")


# Audit of the raw table


def quality_overview(raw: DataFrame) -> DataFrame:
    """Rows, distinct crops, states and seasons (untrimmed) and the year range."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("crop").alias("unique_crops"),
        F.count_distinct("state").alias("unique_states"),
        F.count_distinct("season").alias("unique_seasons"),
        F.min("crop_year").alias("earliest_year"),
        F.max("crop_year").alias("latest_year"),
    ).select(_label("Data Quality Overview"), "*")


def season_length_audit(raw: DataFrame) -> DataFrame:
    """Each stored season with its UTF-8 byte length and frequency; exposes padding."""
    return label_length_audit(raw, "season").select(_label("Season Name Issues"), "season", "length", "frequency")


def yield_distribution(raw: DataFrame) -> DataFrame:
    """Count, extremes, mean, population deviation, zeros and values above 1000 of raw yield."""
    d = value_distribution(raw, "yield", EXTREME_YIELD)
    return d.select(
        _label("Yield Distribution"),
        "total_records",
        F.col("min").alias("min_yield"),
        F.col("max").alias("max_yield"),
        F.col("avg").alias("avg_yield"),
        F.col("std_dev").alias("std_dev_yield"),
        F.col("zero_count").alias("zero_yield_count"),
        F.col("above_count").alias("extreme_high_yield_count"),
    )


def iqr_bounds_report(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """Fences from positive raw yields, and how many raw rows (any yield) lie strictly outside."""
    spark = raw.sparkSession
    fences = iqr_fences(raw.where(F.col("yield") > 0), "yield", k=k).select(
        F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound")
    )
    # At most one row; the left join keeps a row of NULL bounds when there is no positive yield.
    bounds = spark.range(1).join(F.broadcast(fences), F.lit(True), "left").drop("id")
    y = F.col("yield").cast("double")
    counted = raw.select(y.alias("_y")).crossJoin(F.broadcast(bounds)).agg(
        F.count_if(outside(F.col("_y"), F.col("lower_bound"), F.col("upper_bound"))).cast("bigint").alias("outlier_count")
    )
    return bounds.crossJoin(counted).select(_label("Outlier Analysis"), "lower_bound", "upper_bound", "outlier_count")


def zero_yield_sample(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows with zero yield, latest crop year first (a top-k)."""
    return (
        raw.where(F.col("yield") == 0)
        .orderBy(
            F.col("crop_year").desc_nulls_last(),
            F.col("state").asc_nulls_first(),
            F.col("crop").asc_nulls_first(),
            F.col("id").asc(),
        )
        .limit(n)
        .select(
            _label("Zero Yield Analysis"),
            "id",
            "crop",
            "state",
            "season",
            "crop_year",
            "area",
            "production",
            "annual_rainfall",
            "fertilizer",
            "pesticide",
        )
    )


# Validation after cleaning


def flag_summary(raw: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per quality flag, largest first."""
    counts = clean_crop_yield(raw).groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("record_count"))
    # At most four rows (one per flag), so the total over them is a tiny window.
    total = F.sum("record_count").over(Window.partitionBy())
    pct = F.round(F.col("record_count").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 2)
    return counts.select(
        _label("Post-Cleaning Summary"), "data_quality_flag", "record_count", pct.cast("double").alias("percentage")
    ).orderBy(F.col("record_count").desc(), F.col("data_quality_flag"))


def clean_statistics(raw: DataFrame) -> DataFrame:
    """Count, distinct trimmed crops and states, and yield statistics over clean rows."""
    c = clean_rows(raw)
    y = F.col("yield")
    return c.agg(
        F.count(F.lit(1)).alias("clean_records"),
        F.count_distinct("crop").alias("unique_crops"),
        F.count_distinct("state").alias("unique_states"),
        F.min(y).alias("min_yield"),
        F.max(y).alias("max_yield"),
        F.avg(y).cast("double").alias("avg_yield"),
        F.stddev_pop(y).alias("std_dev_yield"),
    ).select(_label("Clean Data Statistics"), "*")


def season_counts(raw: DataFrame) -> DataFrame:
    """Rows per trimmed season over every flag; padded variants merge."""
    return value_counts(raw, trim_spaces("season"), "season").select(
        _label("Season Standardization"), "season", "frequency"
    )


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def top_crops_clean(raw: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """Crops with the highest rounded mean clean yield, among crops with at least ``min_count`` rows."""
    y = F.col("yield")
    g = (
        clean_rows(raw)
        .groupBy("crop")
        .agg(
            F.count(F.lit(1)).alias("records"),
            _round2(F.avg(y)).alias("avg_yield"),
            _round2(F.min(y)).alias("min_yield"),
            _round2(F.max(y)).alias("max_yield"),
        )
        .where(F.col("records") >= min_count)
    )
    return (
        g.orderBy(F.col("avg_yield").desc_nulls_last(), F.col("crop").asc_nulls_last())
        .limit(k)
        .select(_label("Top Crops by Yield"), "crop", "records", "avg_yield", "min_yield", "max_yield")
    )


def state_productivity(raw: DataFrame, k: int = 15) -> DataFrame:
    """States with the highest rounded mean clean yield, with total production."""
    g = (
        clean_rows(raw)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("records"),
            _round2(F.avg("yield")).alias("avg_yield"),
            F.sum("production").cast("bigint").alias("total_production"),
        )
    )
    return (
        g.orderBy(F.col("avg_yield").desc_nulls_last(), F.col("state").asc_nulls_last())
        .limit(k)
        .select(_label("State Productivity"), "state", "records", "avg_yield", "total_production")
    )


# Exports


def export_clean(raw: DataFrame) -> DataFrame:
    """The ten data columns of every clean row, by year, state and crop (NULLs first)."""
    return (
        clean_rows(raw)
        .orderBy(
            F.col("crop_year").asc_nulls_first(),
            F.col("state").asc_nulls_first(),
            F.col("crop").asc_nulls_first(),
            F.col("id"),
        )
        .select(*DATA_COLUMNS)
    )


def export_flagged(raw: DataFrame) -> DataFrame:
    """Every flagged row with flag and note, in declared flag order, then latest year first."""
    flagged = clean_crop_yield(raw).where(F.col("data_quality_flag") != FLAG_ORDER[0])
    return flagged.orderBy(flag_position(), F.col("crop_year").desc_nulls_last(), F.col("id")).select(
        *DATA_COLUMNS, "data_quality_flag", "cleaning_notes"
    )


# Checks


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(crop, year, season, state) combinations with more than one cleaned row, largest first."""
    keys = ["crop", "crop_year", "season", "state"]
    c = raw.select(
        trim_spaces("crop").alias("crop"), "crop_year", trim_spaces("season").alias("season"), trim_spaces("state").alias("state")
    )
    return generic_duplicate_keys(c, keys).select(_label("Duplicate Check"), *keys, "duplicate_count")


def consistency_checks(raw: DataFrame) -> DataFrame:
    """Rows where area, production and yield contradict each other."""
    a, p, y = F.col("area"), F.col("production"), F.col("yield")
    rules = {
        "zero_production_with_area": (a > 0) & (p == 0),
        "production_without_area": (a == 0) & (p > 0),
        "zero_yield_with_production": (a > 0) & (p > 0) & (y == 0),
    }
    return rule_counts(raw, rules).select(_label("Area-Production Consistency"), "*")


def year_coverage(raw: DataFrame) -> DataFrame:
    """Rows and distinct trimmed states and crops per crop year."""
    return (
        raw.select("crop_year", trim_spaces("state").alias("state"), trim_spaces("crop").alias("crop"))
        .groupBy("crop_year")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("state").alias("states_covered"),
            F.count_distinct("crop").alias("crops_covered"),
        )
        .select(_label("Year Coverage"), "crop_year", "records", "states_covered", "crops_covered")
        .orderBy(F.col("crop_year").asc_nulls_first())
    )


def year_coverage_approx(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Year coverage with HyperLogLog distinct counts, for very large inputs.

    Each estimate is capped by the year's row count and is 0 only when no
    label is present.  ``rsd=0.02`` keeps a 10% error five standard errors
    away; halving it quadruples the sketch (about 1,600 words per group and
    column at 0.01) and made the aggregate several times slower.
    """
    g = (
        raw.select("crop_year", trim_spaces("state").alias("state"), trim_spaces("crop").alias("crop"))
        .groupBy("crop_year")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("state", rsd).alias("_s"),
            F.approx_count_distinct("crop", rsd).alias("_c"),
        )
    )
    return g.select(
        "crop_year",
        "records",
        F.least(F.col("_s"), F.col("records")).cast("bigint").alias("states_covered"),
        F.least(F.col("_c"), F.col("records")).cast("bigint").alias("crops_covered"),
    ).orderBy(F.col("crop_year").asc_nulls_first())


def trim_effect(raw: DataFrame) -> DataFrame:
    """Per label column: distinct raw and trimmed values, rows changed by trimming, NULL rows.

    Values are first reduced to distinct ``(column, value)`` pairs with their
    row counts (map-side combined), and the trimmed distinct count is taken
    over those pairs.
    """
    long = raw.select(*LABELS).unpivot([], LABELS, "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("value")
    out = per_value.groupBy("column").agg(
        F.count(v).alias("raw_distinct"),
        F.count_distinct(trim_spaces(v)).alias("trimmed_distinct"),
        F.coalesce(F.sum(F.when(v != trim_spaces(v), F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_changed"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )
    spine = raw.sparkSession.createDataFrame([(i, c) for i, c in enumerate(LABELS)], "_pos int, column string")
    return (
        spine.join(F.broadcast(out), "column", "left")
        .orderBy("_pos")
        .select(
            "column",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["raw_distinct", "trimmed_distinct", "rows_changed", "null_rows"]],
        )
    )


def clean_reconcile(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Raw rows, rows per flag, and whether the four flag counts add up to the raw rows.

    With ``cleaned`` (a stored cleaned table) the flag counts are read from it,
    which checks that the written table kept every raw row; otherwise the
    flags are derived from the raw yields.
    """
    if cleaned is None:
        flags = raw.select(quality_flag("yield", EXTREME_YIELD).alias("f"))
    else:
        flags = cleaned.select(F.col("data_quality_flag").alias("f"))
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    counts = flags.agg(
        F.count_if(F.col("f") == "clean").cast("bigint").alias("clean_rows"),
        F.count_if(F.col("f") == "outlier").cast("bigint").alias("outlier_rows"),
        F.count_if(F.col("f") == "zero_yield").cast("bigint").alias("zero_yield_rows"),
        F.count_if(F.col("f") == "extreme_value").cast("bigint").alias("extreme_rows"),
    )
    counts = raw_rows.crossJoin(counts)
    total = F.col("clean_rows") + F.col("outlier_rows") + F.col("zero_yield_rows") + F.col("extreme_rows")
    return counts.withColumn("balanced", total == F.col("raw_rows"))


def yield_quantiles_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of clean yield per crop (mergeable sketches).

    Each result is an observed yield whose rank is within ``n / accuracy`` of
    the exact rank; the sketch merges across partitions, so a hot crop costs
    one sketch per partition.
    """
    c = clean_rows(raw).select("crop", F.col("yield").cast("double").alias("y"))
    g = c.groupBy("crop").agg(
        F.count("y").alias("n"), F.percentile_approx("y", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.where(F.col("n") > 0).select(
        "crop", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


# (spark, tables_dir) entry points


def crop_quality_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_overview(read_raw(spark, tables_dir))


def crop_season_length_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_length_audit(read_raw(spark, tables_dir))


def crop_yield_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_distribution(read_raw(spark, tables_dir))


def crop_iqr_bounds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iqr_bounds_report(read_raw(spark, tables_dir))


def crop_zero_yield_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_yield_sample(read_raw(spark, tables_dir))


def crop_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_summary(read_raw(spark, tables_dir))


def crop_clean_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_statistics(read_raw(spark, tables_dir))


def crop_season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_counts(read_raw(spark, tables_dir))


def crop_top_crops_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_crops_clean(read_raw(spark, tables_dir))


def crop_state_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_productivity(read_raw(spark, tables_dir))


def crop_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(read_raw(spark, tables_dir))


def crop_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consistency_checks(read_raw(spark, tables_dir))


def crop_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_coverage(read_raw(spark, tables_dir))


def crop_year_coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_coverage_approx(read_raw(spark, tables_dir))


def crop_trim_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim_effect(read_raw(spark, tables_dir))


def crop_clean_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_reconcile(read_raw(spark, tables_dir))


def crop_yield_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_quantiles_approx(read_raw(spark, tables_dir))


# Jobs that write tables and files


def clean_table_job(raw: DataFrame, target: str) -> DataFrame:
    """Trim and flag every raw row, replace the cleaned table at ``target`` and reconcile it.

    ``created_at`` is the time the cleaned rows are written.  The cleaned rows
    are first written to a folder of this run.  Their flag counts must add up
    to the raw row count; otherwise the run fails and ``target`` stays as it is.
    """
    cleaned = clean_crop_yield(raw).withColumn("created_at", F.current_timestamp())
    staging = run_dir(raw.sparkSession, "crop_yield_staged")
    cleaned.write.parquet(staging)
    staged = raw.sparkSession.read.parquet(staging)
    check = clean_reconcile(raw, staged).first()
    if not check["balanced"]:
        raise RuntimeError(f"cleaned table does not reconcile with the raw table: {check.asDict()}")
    staged.write.mode("overwrite").parquet(target)
    return raw.sparkSession.read.parquet(target)


def crop_clean_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the cleaning job into ``target`` (a new run folder below the shared folder by default)."""
    return clean_table_job(read_raw(spark, tables_dir), target or run_dir(spark, "crop_yield_cleaned"))


def crop_export_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean export, also written as a CSV folder (header, padding kept, ``NA`` for NULL)."""
    result = materialize(export_clean(read_raw(spark, tables_dir)))  # sorted once for both uses
    write_csv(result, out_dir or run_dir(spark, "crop_export_clean"))
    return result


def crop_export_flagged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagged rows for review, also written as a CSV folder."""
    result = materialize(export_flagged(read_raw(spark, tables_dir)))
    write_csv(result, out_dir or run_dir(spark, "crop_export_flagged"))
    return result


# Further checks


def yield_recompute_check(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per trimmed crop: how often the stored yield disagrees with production / area.

    Over rows with area > 0 and production and yield present: ``checked``
    rows, ``mismatched`` rows where ``|yield - production / area|`` exceeds
    ``tolerance`` times ``max(1, production / area)``, and the largest
    absolute difference.  Crops counted in other units (nuts rather than
    tonnes) or rows with unit errors stand out; most mismatched first.
    """
    ratio = F.col("production").cast("double") / F.col("area").cast("double")
    diff = F.abs(F.col("yield").cast("double") - ratio)
    rows = raw.where((F.col("area") > 0) & F.col("production").isNotNull() & F.col("yield").isNotNull()).select(
        trim_spaces("crop").alias("crop"), diff.alias("_d"), ratio.alias("_r")
    )
    bad = F.col("_d") > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("_r")))
    return (
        rows.groupBy("crop")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if(bad).cast("bigint").alias("mismatched"),
            F.max("_d").alias("max_abs_diff"),
        )
        .orderBy(F.col("mismatched").desc(), F.col("crop").asc_nulls_last())
    )


def flag_summary_by_crop(raw: DataFrame) -> DataFrame:
    """Per trimmed crop: rows per quality flag and the flagged share (percent, 2 places), most flagged first."""
    c = clean_crop_yield(raw).select("crop", "data_quality_flag")
    f = F.col("data_quality_flag")
    g = c.groupBy("crop").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(f == "clean").cast("bigint").alias("clean_rows"),
        F.count_if(f == "outlier").cast("bigint").alias("outlier_rows"),
        F.count_if(f == "zero_yield").cast("bigint").alias("zero_yield_rows"),
        F.count_if(f == "extreme_value").cast("bigint").alias("extreme_rows"),
    )
    flagged = F.col("records") - F.col("clean_rows")
    share = F.round(flagged.cast("decimal(20,0)") * 100 / F.col("records").cast("decimal(20,0)"), 2).cast("double")
    return g.withColumn("flagged_percent", share).orderBy(
        F.col("flagged_percent").desc(), F.col("records").desc(), F.col("crop").asc_nulls_last()
    )


def crop_yield_recompute_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_recompute_check(read_raw(spark, tables_dir))


def crop_flag_summary_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_summary_by_crop(read_raw(spark, tables_dir))
