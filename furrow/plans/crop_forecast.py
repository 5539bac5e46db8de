"""Yield forecasts for the latest crop year, from the years before it.

A forecast starts from the median yield of the crop and is moved by the effects
of state and season: how far yields there usually lie above or below their
crop's median, as a factor.  Effects are medians of logarithms, so single wrong
returns do not bend them, and effects of few rows are drawn towards none.

The fitted model is a small table, ``kind, label, value, rows``, stored for reuse.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.quantiles import exact_quantiles
from furrow.plans.crops import clean_rows, read_raw
from furrow.session import run_dir

CAUTION = 50  # rows at which an effect counts by half
MIDDLE = {"median": 0.5}


def _with_value(rows: DataFrame, model: DataFrame, kind: str, name: str) -> DataFrame:
    """Add the model's value for each row's label of a ``kind``; null labels have values of their own."""
    values = model.where(F.col("kind") == kind).select(F.col("label").alias("_label"), F.col("value").alias(name))
    return rows.join(values, F.col(kind).eqNullSafe(F.col("_label")), "left").drop("_label")


def _effects(residuals: DataFrame, kind: str, residual: Column) -> DataFrame:
    """Median residual of each label, less where there are few rows."""
    found = residuals.groupBy(F.col(kind).alias("label")).agg(F.percentile_approx(residual, 0.5, 10_000).alias("_median"), F.count("*").alias("rows"))
    return found.select(F.lit(kind).alias("kind"), "label", (F.col("_median") * F.col("rows") / (F.col("rows") + CAUTION)).alias("value"), "rows")


def fit_yield_model(history: DataFrame, path: str) -> DataFrame:
    """Fit the model on clean rows with ``crop, season, state, yield`` and store it at ``path``."""
    spark = history.sparkSession
    known = history.where("yield > 0").select("crop", "season", "state", F.col("yield").cast("double").alias("yield"))
    crops = exact_quantiles(known, ["yield"], MIDDLE, ["crop"]).select(
        F.lit("crop").alias("kind"), F.col("crop").alias("label"), F.col("median").alias("value"), F.col("n").alias("rows")
    )
    overall = exact_quantiles(known, ["yield"], MIDDLE).select(
        F.lit("overall").alias("kind"), F.lit(None).cast("string").alias("label"), F.col("median").alias("value"), F.col("n").alias("rows")
    )
    overall.unionByName(crops).write.mode("overwrite").partitionBy("kind").parquet(path)
    shape = "label string, value double, rows long, kind string"
    for kind, before in (("state", []), ("season", ["state"])):
        rows = _with_value(known, spark.read.schema(shape).parquet(path), "crop", "_crop")
        residual = F.log("yield") - F.log("_crop")
        for earlier in before:
            rows = _with_value(rows, spark.read.schema(shape).parquet(path), earlier, f"_{earlier}")
            residual = residual - F.col(f"_{earlier}")
        _effects(rows, kind, residual).drop("kind").write.mode("overwrite").parquet(os.path.join(path, f"kind={kind}"))
    return spark.read.schema(shape).parquet(path)


def forecast(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``naive_yield``, the crop's median, and ``predicted_yield``; yields in ``rows`` play no part.

    A crop that the model does not know gets the median of all; unknown states
    and seasons change nothing.  Without any yields to learn from both are null.
    """
    overall = model.where("kind = 'overall'").select(F.col("value").alias("_overall"))
    median = overall.first()
    for kind in ("crop", "state", "season"):
        rows = _with_value(rows, model, kind, f"_{kind}")
    naive = F.coalesce("_crop", F.lit(median[0] if median else None).cast("double"))
    change = F.exp(F.coalesce("_state", F.lit(0.0)) + F.coalesce("_season", F.lit(0.0)))
    return rows.withColumns({"naive_yield": naive, "predicted_yield": naive * change}).drop("_crop", "_state", "_season")


def yield_forecast(raw: DataFrame, path: str) -> DataFrame:
    """Forecast every clean row of the latest crop year with a model of all earlier ones, stored at ``path``."""
    clean = clean_rows(raw)
    latest = clean.agg(F.max("crop_year")).first()[0]
    model = fit_yield_model(clean.where(F.col("crop_year") < latest), path)
    wanted = clean.where(F.col("crop_year") == latest).select("id", "crop", "season", "state", "yield")
    return forecast(wanted, model).select("id", "crop", "yield", "naive_yield", "predicted_yield")


def crop_yield_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return yield_forecast(read_raw(spark, tables_dir), os.path.join(out_dir or run_dir(spark, "crop_yield_forecast"), "model"))
