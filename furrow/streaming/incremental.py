"""Incremental cleaning of raw crop rows and incremental loading of delivered lines.

Both jobs read a folder of Parquet files as a file stream.  Progress (which
files were read, and for the loader which lines were already loaded) lives in
the checkpoint folder, so a stopped job resumes where it stopped.  Each
micro-batch is written by ``foreachBatch`` into its own ``batch_id=<n>``
folder with overwrite semantics: a batch that is replayed after a failure
replaces its own output instead of adding to it, which makes the sink
exactly-once.  Nothing is dropped for lateness: there is no watermark, and a
row loaded years late is processed when its file arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from furrow.plans.crop_feed import (
    FEED_TABLE,
    LOADED_COLUMNS,
    QUARANTINE_COLUMNS,
    accepted_lines,
    classify,
    first_deliveries,
    line_ids,
    rejected_lines,
    typed_rows,
)
from furrow.plans.crops import RAW_SCHEMA, RAW_TABLE, clean_crop_yield
from furrow.session import run_dir
from furrow.sources.tables import table_path

BATCH_COLUMN = "batch_id"
# Ids of loaded lines: the micro-batch id in the high bits, the line's id within the batch below.
BATCH_ID_SHIFT = 40

FEED_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("received_at", TimestampType(), False),
    ]
)

def _source(spark: SparkSession, schema: StructType, source_dir: str, file_glob: str, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(source_dir)


def _table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a stored table from, and which of its files belong to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), "*.parquet"
    return tables_dir, f"{name}.parquet"


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """A table written batch by batch, without the batch folder column.

    With a ``schema``, a table that no batch has reached yet is read as empty.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if schema is not None and not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop(BATCH_COLUMN)


def start_clean_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw crop rows as their files arrive and append them to the cleaned table at ``target``.

    Each raw row gives exactly one cleaned row (labels trimmed, flag and note
    from the yield), with ``created_at`` the time it was appended.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_crop_yield(batch).withColumn("created_at", F.current_timestamp())
        cleaned.write.mode("overwrite").parquet(_batch_path(target, batch_id))

    stream = _source(spark, RAW_SCHEMA, source_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_feed_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load delivered lines as they arrive: accepted rows to ``target``, rejected lines to ``quarantine``.

    A ``(file_name, line_no)`` is loaded once, from its earliest delivery:
    within a batch the arrival time decides, and lines that an earlier batch
    has read are left out.  Those are listed beside ``target``, one folder per
    batch, and only compared for the files in the batch.  Ids are unique across
    all batches: ``batch_id << 40`` plus the batch's own line id (file block
    start plus line number); a batch that needs more ids fails.
    """
    seen = f"{target.rstrip('/')}_lines"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = first_deliveries(batch)
        if batch_id:
            earlier = batch.sparkSession.read.parquet(seen).where(F.col(BATCH_COLUMN) < batch_id)
            earlier = earlier.join(batch.select("file_name").distinct(), "file_name", "left_semi")
            lines = lines.join(earlier, ["file_name", "line_no"], "left_anti")
        # The batch is read several times; its lines are parsed once.
        staging = run_dir(batch.sparkSession, "feed_batch")
        classify(lines).write.parquet(staging)
        parsed = batch.sparkSession.read.parquet(staging)
        first_id = int(batch_id) << BATCH_ID_SHIFT
        numbered = line_ids(accepted_lines(parsed), F.lit(first_id))
        fits = F.col("_id") < F.lit(first_id + (1 << BATCH_ID_SHIFT))
        checked = F.when(fits, F.col("_id")).otherwise(F.raise_error(F.lit("the batch holds too many lines for its ids")).cast("bigint"))
        loaded = typed_rows(numbered, checked, F.current_timestamp())
        loaded.write.mode("overwrite").parquet(_batch_path(target, batch_id))
        rejected_lines(parsed).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        parsed.select("file_name", "line_no").write.mode("overwrite").parquet(_batch_path(seen, batch_id))

    stream = _source(spark, FEED_SCHEMA, source_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# (spark, tables_dir) entry points: stream the stored table, one file or a folder of them, until it is used up.


def crop_clean_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "crop_clean_incremental")
    target = os.path.join(out, "crop_yield_cleaned")
    source, files = _table_source(spark, tables_dir, RAW_TABLE)
    q = start_clean_stream(spark, source, target, os.path.join(out, "checkpoint"), files)
    q.awaitTermination()
    nothing = clean_crop_yield(spark.createDataFrame([], RAW_SCHEMA)).withColumn("created_at", F.current_timestamp())
    return read_batches(spark, target, nothing.schema)


def crop_feed_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "crop_feed_incremental_load")
    target = os.path.join(out, "crop_yield_raw")
    source, files = _table_source(spark, tables_dir, FEED_TABLE)
    q = start_feed_stream(spark, source, target, os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"), files)
    q.awaitTermination()
    return read_batches(spark, target, StructType([*RAW_SCHEMA, *FEED_SCHEMA[:2]])).select(*LOADED_COLUMNS)


__all__ = [
    "start_clean_stream",
    "start_feed_stream",
    "read_batches",
    "crop_clean_incremental",
    "crop_feed_incremental_load",
    "QUARANTINE_COLUMNS",
]
