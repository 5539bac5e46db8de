"""Parquet tables and CSV reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored table.

    The write is one distributed job; reading back gives later steps a
    lineage that starts at the stored files.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_writer_options(null_value: str = "NA", empty_value: str = "") -> dict[str, str]:
    """Header, ``NA`` for NULL unless told otherwise, and no trimming: padding in labels is data."""
    return {
        "header": "true",
        "nullValue": null_value,
        "emptyValue": empty_value,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "quoteAll": "false",
    }


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_value: str = "NA", empty_value: str = "") -> str:
    """Write ``df`` as a CSV folder with a header, no row names and ``null_value`` for NULL.

    ``single_file=True`` coalesces to one part file; use it only for small
    reports (a few thousand rows), never for a table.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**csv_writer_options(null_value, empty_value)).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_value: str = "NA",
    trim: bool = False,
    order_col: str | None = None,
) -> DataFrame:
    """Read a headed CSV; types are inferred unless ``schema`` is given.

    ``trim=True`` strips white space around fields the way some CSV readers
    do; by default fields keep their padding.  ``order_col`` adds a column
    whose ascending order is the order of the rows in the files: the file
    path, the start of the file split and the row's position in its split.
    """
    r = spark.read.options(
        header="true",
        nullValue=null_value,
        escape='"',
        ignoreLeadingWhiteSpace=str(trim).lower(),
        ignoreTrailingWhiteSpace=str(trim).lower(),
    )
    r = r.schema(schema) if schema is not None else r.option("inferSchema", "true")
    df = r.csv(path)
    if order_col:
        df = df.withColumn(
            order_col,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    return df


def add_audit_columns(
    df: DataFrame,
    order_by: list,
    now=None,
    id_col: str = "id",
    time_col: str = "created_at",
    start: int = 1,
) -> DataFrame:
    """Add a surrogate key ``1..N`` in ``order_by`` order and a load time.

    The key is numbered over range partitions (no single-task window);
    ``now`` fixes the load time (a ``datetime``), otherwise the current
    timestamp is used.
    """
    from furrow.functions.sequence import with_sequence

    numbered = with_sequence(df, order_by, id_col, start)
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return numbered.withColumn(time_col, stamp)
