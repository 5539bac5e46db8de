"""Loading delivered crop returns into the raw crop table.

Each return file covers one state and crop year and is stored one line per
row.  Files can be delivered more than once and lines can be stored twice;
each ``(file_name, line_no)`` counts once, from its earliest delivery.  Line 1
is the header.  Data lines are parsed against the declared ten-column schema;
accepted lines become typed raw crop rows with a new unique id and the load
time, rejected lines go to a quarantine with the first rule they break.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.joins import join_lookup
from furrow.functions.sequence import with_prefix_offsets
from furrow.session import run_dir
from furrow.sources.delivered_csv import Field, parse_lines, strip_line
from furrow.sources.tables import read_table

FEED_TABLE = "crop_feed_lines"
# The declared columns of a crop return, in header order.
CROP_FIELDS = [
    Field("crop", "text", max_chars=100),
    Field("crop_year", "int"),
    Field("season", "text", max_chars=50),
    Field("state", "text", max_chars=100),
    Field("area", "decimal", precision=15, scale=2),
    Field("production", "bigint"),
    Field("annual_rainfall", "decimal", precision=10, scale=2),
    Field("fertilizer", "decimal", precision=15, scale=2),
    Field("pesticide", "decimal", precision=15, scale=2),
    Field("yield", "decimal", precision=15, scale=6),
]
HEADER = ",".join(f.name for f in CROP_FIELDS)
LOADED_COLUMNS = ["id", *[f.name for f in CROP_FIELDS], "created_at", "file_name", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLE)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: the line and time of its earliest delivery.

    Stored copies share their arrival time and text, so the earliest copy is
    well defined.  The aggregate is map-side combined.
    """
    return lines.groupBy("file_name", "line_no").agg(
        F.min_by("line", "received_at").alias("line"), F.min("received_at").alias("received_at")
    )


def classify(lines: DataFrame) -> DataFrame:
    """Stripped text, ``kind`` (header, blank or data) and, for data lines, ``reason`` and typed fields."""
    stripped = lines.withColumn("_text", strip_line(F.col("line")))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    typed = parse_lines(stripped.withColumn("kind", kind), CROP_FIELDS, "_text")
    is_data = F.col("kind") == "data"
    return typed.withColumn("reason", F.when(is_data, F.col("reason")))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with the first rule they break, and the line as stored."""
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def typed_rows(accepted: DataFrame, id_col: Column, loaded_at: Column) -> DataFrame:
    return accepted.select(
        id_col.alias("id"), *[f.name for f in CROP_FIELDS], loaded_at.alias("created_at"), "file_name", "line_no"
    )


def line_ids(accepted: DataFrame, base: Column | int = 0) -> DataFrame:
    """Add ``_id``: unique ids increasing in ``(file_name, line_no)`` order.

    Each file gets a block of ids as long as its largest line number; a
    line's id is its file's block start plus its line number.  Only the
    one-row-per-file table of block starts is numbered (prefix sums over
    range partitions), so no step gathers the lines of a file -- however
    large -- in one task, and the lines themselves are never materialised.
    """
    spans = accepted.groupBy("file_name").agg(F.max("line_no").alias("_span"))
    starts = with_prefix_offsets(spans, "file_name", "_span", "_start").select(
        F.col("file_name").alias("_f"), "_start"
    )
    b = base if isinstance(base, Column) else F.lit(int(base))
    joined = join_lookup(accepted, starts, F.col("file_name") == F.col("_f"), F.col("line_no"))
    return joined.withColumn("_id", b + F.col("_start") + F.col("line_no")).drop("_f", "_start")


def feed_load_job(lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse, validate and load delivered lines; replace the raw crop table and the quarantine.

    Accepted lines get unique ids increasing in ``(file_name, line_no)``
    order (see ``line_ids``) and the load time.  Returns the stored raw crop
    table.

    The first-delivery shuffle and the parse run once: the parsed lines are
    persisted for the three readers (id blocks, accepted rows, quarantine)
    and released after the writes.  Blocks lost with an executor are
    recomputed from the lines.
    """
    parsed = classify(first_deliveries(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = line_ids(accepted_lines(parsed))
        loaded = typed_rows(accepted, F.col("_id"), F.current_timestamp())
        loaded.write.mode("overwrite").parquet(target)
        rejected_lines(parsed).write.mode("overwrite").parquet(quarantine)
    finally:
        parsed.unpersist()
    return lines.sparkSession.read.parquet(target).select(*LOADED_COLUMNS)


def delivery_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, data lines, accepted and rejected, header check."""
    per_file = lines.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    parsed = classify(first_deliveries(lines))
    is_data = F.col("kind") == "data"
    counts = parsed.groupBy(F.col("file_name").alias("_f")).agg(
        F.count_if(is_data).cast("bigint").alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNull()).cast("bigint").alias("accepted"),
        F.count_if(is_data & F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
        F.coalesce(F.max(F.when(F.col("kind") == "header", F.col("_text") == F.lit(HEADER))), F.lit(False)).alias(
            "header_ok"
        ),
    )
    out = per_file.join(counts, per_file["file_name"] == counts["_f"], "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_received",
        "last_received",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["data_lines", "accepted", "rejected"]],
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


# (spark, tables_dir) entry points


def crop_feed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivered lines into a raw crop table (and quarantine) under ``out_dir``."""
    out = out_dir or run_dir(spark, "crop_feed_load")
    return feed_load_job(read_feed(spark, tables_dir), os.path.join(out, "crop_yield_raw"), os.path.join(out, "quarantine"))


def crop_feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rejected delivered lines, written as the quarantine table under ``out_dir``."""
    out = out_dir or run_dir(spark, "crop_feed_quarantine")
    rejected = rejected_lines(classify(first_deliveries(read_feed(spark, tables_dir))))
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*QUARANTINE_COLUMNS)


def crop_feed_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_summary(read_feed(spark, tables_dir))
