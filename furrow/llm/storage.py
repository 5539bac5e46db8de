"""Files and tables in the folder that driver and executors share."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import run_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder below the shared folder, with its file system's scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run_dir(spark, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps then read finished files, so a lost executor costs only its
    running tasks and every reader sees the same rows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_output(uri: str):
    """A binary output stream; missing parent folders are made."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A binary input stream."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, compression=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def crc32_remainder(key: str, modulus: int):
    """``crc32`` of a key's decimal text, modulo ``modulus``: a fixed, even split of rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus
