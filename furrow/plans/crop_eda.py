"""Exploratory analysis of the clean crop data.

The analysis input is the clean export: clean rows, labels trimmed, the seven
numeric columns as double, repeated rows kept.  The queries here are the
statistics, rankings, outlier checks, correlations, fits and chart tables of
the exploratory job; ``eda_job`` runs them together, writes the CSV reports
and chart tables, and returns the key-findings row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators import charts, outliers, profile, stats, summarize
from furrow.operators.clean import log_transform
from furrow.plans.crops import DATA_COLUMNS, NUMERIC, crop_data, read_raw
from furrow.session import materialize, run_dir
from furrow.sources.tables import write_csv

PREDICTORS = ["area", "annual_rainfall", "fertilizer"]


def _export_order() -> list[Column]:
    return [
        F.col("crop_year").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
        F.col("crop").asc_nulls_first(),
        F.col("id").asc(),
    ]


def _export_order_reversed() -> list[Column]:
    return [
        F.col("crop_year").desc_nulls_last(),
        F.col("state").desc_nulls_last(),
        F.col("crop").desc_nulls_last(),
        F.col("id").desc(),
    ]


def shape(data: DataFrame) -> DataFrame:
    return profile.shape(data.select(*DATA_COLUMNS))


def head_rows(data: DataFrame, n: int = 6) -> DataFrame:
    return profile.head_rows(data, _export_order(), n).select("id", *DATA_COLUMNS)


def tail_rows(data: DataFrame, n: int = 6) -> DataFrame:
    return profile.tail_rows(data, _export_order(), _export_order_reversed(), n).select("id", *DATA_COLUMNS)


def missing_counts(data: DataFrame) -> DataFrame:
    return profile.missing_counts(data, DATA_COLUMNS, order="desc", names=("Variable", "Missing_Count"))


def count_duplicates(data: DataFrame) -> DataFrame:
    return profile.count_duplicates(data, DATA_COLUMNS)


def iqr_flag(data: DataFrame) -> DataFrame:
    return outliers.iqr_flag(data, "yield", ["id"])


def iqr_outlier_rate(data: DataFrame) -> DataFrame:
    """Interquartile outliers of yield and their share of all rows (half-to-even, 2 places)."""
    f = iqr_flag(data)
    agg = f.agg(
        F.count_if(F.col("is_outlier")).cast("bigint").alias("outlier_count"),
        F.count(F.lit(1)).alias("total_records"),
    )
    return agg.withColumn(
        "outlier_percent",
        F.when(F.col("total_records") > 0, F.bround(F.col("outlier_count") / F.col("total_records") * 100, 2)),
    )


def iqr_outlier_summary(data: DataFrame) -> DataFrame:
    """Min, max, mean and count of the flagged yields (true flags only)."""
    f = iqr_flag(data).where(F.col("is_outlier"))
    return f.agg(
        F.min("yield").alias("min_yield"),
        F.max("yield").alias("max_yield"),
        F.avg("yield").alias("avg_yield"),
        F.count(F.lit(1)).alias("count"),
    )


def corr_complete(data: DataFrame) -> DataFrame:
    return stats.correlation_matrix(data, NUMERIC, complete=True)


def target_correlations(data: DataFrame, target: str = "yield") -> DataFrame:
    """Correlation of ``target`` with each numeric column, strongest first, rounded to 3 places."""
    m = corr_complete(data).where(F.col("col_y") == target)
    pos = F.array_position(F.array(*[F.lit(c) for c in NUMERIC]), F.col("col_x"))
    # Seven rows: ranking them with a window is bounded by the column count.
    rank = F.row_number().over(Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), pos)).cast("int")
    return m.select(rank.alias("rank"), F.col("col_x").alias("variable"), F.bround("r", 3).alias("r")).orderBy("rank")


def linear_fits(data: DataFrame) -> DataFrame:
    return stats.linear_fits(data, "yield", PREDICTORS)


def linear_fit_band(data: DataFrame, points: int = 80) -> DataFrame:
    return stats.linear_fit_band(data, "yield", PREDICTORS, points)


def yield_histogram(data: DataFrame, bins: int = 50) -> DataFrame:
    return charts.histogram_centered(data, "yield", bins)


def log_yield_histogram(data: DataFrame, bins: int = 50) -> DataFrame:
    return charts.histogram_centered(log_transform(data, "yield", "log_yield"), "log_yield", bins)


def box_stats_by_season(data: DataFrame) -> DataFrame:
    return charts.box_stats(data, ["yield"], by=["season"]).drop("column")


def box_fliers(data: DataFrame) -> DataFrame:
    return charts.box_fliers(data, ["yield"], keep=["id"], by=["season"]).select(
        "id", "season", F.col("value").alias("yield")
    )


def scatter_density(data: DataFrame, bins: int = 30) -> DataFrame:
    return charts.scatter_density(data, "yield", PREDICTORS, bins)


def six_number_summary(data: DataFrame) -> DataFrame:
    return profile.six_number_summary(data, NUMERIC)


def detailed_stats(data: DataFrame) -> DataFrame:
    return profile.detailed_stats(data, NUMERIC, 2)


def cardinality_summary(data: DataFrame) -> DataFrame:
    return profile.cardinality_summary(
        data, ["crop", "state", "season"], "crop_year", ["unique_crops", "unique_states", "unique_seasons"]
    )


def yearly_trend(data: DataFrame) -> DataFrame:
    d = data.withColumn("crop_year", F.col("crop_year").cast("int"))
    s = summarize.grouped_summary(d, "crop_year", "yield")
    return s.select(
        "crop_year", F.col("avg").alias("avg_yield"), F.col("median").alias("median_yield"), "count"
    ).orderBy(F.col("crop_year").asc_nulls_first())


def state_yearly_trend(data: DataFrame) -> DataFrame:
    """Per state and crop year: rows, mean and median yield and total production.

    The state-level breakdown of the yearly trend, for following each
    state's harvests over time.  States sort first (NULL last), then years
    (NULL first).  ``total_production`` is NULL when no row of the group
    reports production.
    """
    d = data.withColumn("crop_year", F.col("crop_year").cast("int"))
    s = summarize.grouped_summary(d, ["state", "crop_year"], "yield", [F.sum("production").alias("total_production")])
    return s.select(
        "state",
        "crop_year",
        F.col("count").alias("records"),
        F.col("avg").alias("avg_yield"),
        F.col("median").alias("median_yield"),
        "total_production",
    ).orderBy(F.col("state").asc_nulls_last(), F.col("crop_year").asc_nulls_first())


def _by_mean(label: str) -> list[Column]:
    return [F.col("avg_yield").desc_nulls_last(), F.col(label).asc_nulls_last()]


def seasonal_summary(data: DataFrame) -> DataFrame:
    s = summarize.grouped_summary(data, "season", "yield")
    return s.select(
        "season",
        "count",
        F.col("avg").alias("avg_yield"),
        F.col("median").alias("median_yield"),
        F.col("sd").alias("sd_yield"),
        F.col("min").alias("min_yield"),
        F.col("max").alias("max_yield"),
    ).orderBy(*_by_mean("season"))


def top_by_yield(data: DataFrame, label: str, min_count: int, k: int) -> DataFrame:
    return summarize.top_groups(
        data, label, [F.avg("yield").alias("avg_yield")], _by_mean(label), k, min_count
    ).select(label, "avg_yield", "count")


def top_crops_by_yield(data: DataFrame) -> DataFrame:
    return top_by_yield(data, "crop", 50, 15)


def top_states_by_yield(data: DataFrame) -> DataFrame:
    return top_by_yield(data, "state", 100, 15)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def top_states_detailed(data: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    return summarize.top_groups(
        data,
        "state",
        [F.avg("yield").alias("avg_yield"), _sum0("production").alias("total_production"), _sum0("area").alias("total_area")],
        _by_mean("state"),
        k,
        min_count,
    ).select("state", "count", "avg_yield", "total_production", "total_area")


def top_crops_detailed(data: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    return summarize.top_groups(
        data,
        "crop",
        [
            F.avg("yield").alias("avg_yield"),
            _sum0("production").alias("total_production"),
            _sum0("area").alias("total_area"),
            F.avg("annual_rainfall").alias("avg_rainfall"),
        ],
        _by_mean("crop"),
        k,
        min_count,
    ).select("crop", "count", "avg_yield", "total_production", "total_area", "avg_rainfall")


def _nested(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Gather an already reduced, bounded result into one array-of-struct column."""
    return df.agg(F.array_sort(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias(name))


def eda_summary(data: DataFrame) -> DataFrame:
    """One nested record: dataset facts, yield summary, correlations with yield,
    seasonal summary and the top-10 state and crop tables.

    Every part is reduced on the cluster first; only those small results
    (seven correlations, one row per season, ten states, ten crops) are
    gathered into arrays.
    """
    card = cardinality_summary(data)
    facts = shape(data).crossJoin(card).select(
        F.struct(
            "rows", "columns", "unique_crops", "unique_states", "unique_seasons", "first_year", "last_year", "year_range"
        ).alias("dataset")
    )
    ys = profile.six_number_summary(data, ["yield"]).select(
        F.struct("min", "q1", "median", "mean", "q3", "max", "missing").alias("yield_summary")
    )
    corr = _nested(target_correlations(data), "yield_correlations", ["rank"])
    seasons = seasonal_summary(data).withColumn(
        "rank", F.row_number().over(Window.orderBy(*_by_mean("season"))).cast("int")
    )
    seasonal = _nested(seasons, "seasonal_summary", ["rank"])
    states = top_states_detailed(data).withColumn(
        "rank", F.row_number().over(Window.orderBy(*_by_mean("state"))).cast("int")
    )
    crops = top_crops_detailed(data).withColumn(
        "rank", F.row_number().over(Window.orderBy(*_by_mean("crop"))).cast("int")
    )
    return (
        facts.crossJoin(ys)
        .crossJoin(corr)
        .crossJoin(seasonal)
        .crossJoin(_nested(states, "top_states", ["rank"]))
        .crossJoin(_nested(crops, "top_crops", ["rank"]))
    )


def key_findings(
    data: DataFrame,
    seasons: DataFrame | None = None,
    states: DataFrame | None = None,
    crops: DataFrame | None = None,
) -> DataFrame:
    """Rows; mean, min and max yield (half to even, 2 places); best season, state and crop.

    ``seasons``, ``states`` and ``crops`` may pass in already computed
    seasonal and top-10 tables, which are then reused.
    """
    y = F.col("yield")
    overall = data.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.bround(F.avg(y), 2).alias("avg_yield"),
        F.bround(F.min(y), 2).alias("min_yield"),
        F.bround(F.max(y), 2).alias("max_yield"),
    )
    seasons = seasons if seasons is not None else seasonal_summary(data)
    states = states if states is not None else top_states_detailed(data, k=1)
    crops = crops if crops is not None else top_crops_detailed(data, k=1)
    best = [
        seasons.orderBy(*_by_mean("season")).limit(1).select(F.col("season").alias("top_season")),
        states.orderBy(*_by_mean("state")).limit(1).select(F.col("state").alias("top_state")),
        crops.orderBy(*_by_mean("crop")).limit(1).select(F.col("crop").alias("top_crop")),
    ]
    one = data.sparkSession.range(1)
    for part in best:
        # Each part is at most one row; a left join keeps NULL when nothing qualifies.
        one = one.join(F.broadcast(part), F.lit(True), "left")
    return overall.crossJoin(one.drop("id"))


def eda_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole exploratory job: CSV reports and chart tables under ``out_dir``; returns the key findings.

    Reports (CSV with header, ``NA`` for NULL): ``seasonal_summary``,
    ``top_states``, ``top_crops``.  Chart tables (Parquet): the yield and
    log-yield histograms, top crops and states by mean yield, yield box plot
    by season, the yearly trend, the correlation heat map and the three
    scatter plots with their fitted lines and bands.  The three reports are
    small reduced tables; they are kept in memory for the job so that the key
    findings reuse them instead of recomputing.
    """
    data = crop_data(raw)
    reports = {
        "seasonal_summary": seasonal_summary(data).persist(),
        "top_states": top_states_detailed(data).persist(),
        "top_crops": top_crops_detailed(data).persist(),
    }
    try:
        for name, table in reports.items():
            write_csv(table, os.path.join(out_dir, "reports", name), single_file=True)
        chart_tables = {
            "yield_histogram": yield_histogram(data),
            "log_yield_histogram": log_yield_histogram(data),
            "top_crops_by_yield": top_crops_by_yield(data),
            "top_states_by_yield": top_states_by_yield(data),
            "yield_box_by_season": box_stats_by_season(data),
            "yearly_trend": yearly_trend(data),
            "correlation_heatmap": corr_complete(data),
            "scatter_density": scatter_density(data),
            "linear_fits": linear_fits(data),
            "linear_fit_band": linear_fit_band(data),
        }
        for name, table in chart_tables.items():
            table.write.mode("overwrite").parquet(os.path.join(out_dir, "charts", name))
        findings = key_findings(data, reports["seasonal_summary"], reports["top_states"], reports["top_crops"])
        findings.write.mode("overwrite").parquet(os.path.join(out_dir, "key_findings"))
    finally:
        for table in reports.values():
            table.unpersist()
    return data.sparkSession.read.parquet(os.path.join(out_dir, "key_findings"))


# (spark, tables_dir) entry points


def _data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crop_data(read_raw(spark, tables_dir))


def crop_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape(_data(spark, tables_dir))


def crop_head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return head_rows(_data(spark, tables_dir))


def crop_tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tail_rows(_data(spark, tables_dir))


def crop_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_counts(_data(spark, tables_dir))


def crop_count_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_duplicates(_data(spark, tables_dir))


def crop_iqr_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iqr_flag(_data(spark, tables_dir))


def crop_iqr_outlier_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iqr_outlier_rate(_data(spark, tables_dir))


def crop_iqr_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iqr_outlier_summary(_data(spark, tables_dir))


def crop_corr_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_complete(_data(spark, tables_dir))


def crop_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_correlations(_data(spark, tables_dir))


def crop_linear_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_fits(_data(spark, tables_dir))


def crop_linear_fit_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_fit_band(_data(spark, tables_dir))


def crop_yield_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yield_histogram(_data(spark, tables_dir))


def crop_log_yield_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_yield_histogram(_data(spark, tables_dir))


def crop_box_stats_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats_by_season(_data(spark, tables_dir))


def crop_box_fliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_fliers(_data(spark, tables_dir))


def crop_scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scatter_density(_data(spark, tables_dir))


def crop_six_number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return six_number_summary(_data(spark, tables_dir))


def crop_detailed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detailed_stats(_data(spark, tables_dir))


def crop_cardinality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cardinality_summary(_data(spark, tables_dir))


def crop_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_trend(_data(spark, tables_dir))


def crop_state_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_yearly_trend(_data(spark, tables_dir))


def crop_seasonal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal_summary(_data(spark, tables_dir))


def crop_top_crops_by_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_crops_by_yield(_data(spark, tables_dir))


def crop_top_states_by_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_states_by_yield(_data(spark, tables_dir))


def crop_top_states_detailed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-10 states, also written as a CSV report under ``out_dir`` (a new run folder by default)."""
    result = materialize(top_states_detailed(_data(spark, tables_dir)))
    write_csv(result, out_dir or run_dir(spark, "top_states"), single_file=True)
    return result


def crop_top_crops_detailed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-10 crops, also written as a CSV report under ``out_dir`` (a new run folder by default)."""
    result = materialize(top_crops_detailed(_data(spark, tables_dir)))
    write_csv(result, out_dir or run_dir(spark, "top_crops"), single_file=True)
    return result


def crop_eda_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eda_summary(_data(spark, tables_dir))


def crop_eda_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return eda_job(read_raw(spark, tables_dir), out_dir or run_dir(spark, "crop_eda"))
