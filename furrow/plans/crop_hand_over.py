"""Handing the cleaned crop table over as CSV files, and loading such files into the declared table.

A line holds one row whatever its labels contain: in labels, a backslash is
written as ``\\s``, a line feed as ``\\n`` and a carriage return as ``\\r``.  A
missing value is ``\\N``, an empty text ``""``.  So files of any size can be read
in parallel.  Each line ends with a checksum of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from furrow.operators.clean import FLAG_ORDER, apply_schema
from furrow.plans.crops import DATA_COLUMNS, LABELS, RAW_SCHEMA, clean_crop_yield, read_raw
from furrow.session import run_dir
from furrow.sources.tables import add_audit_columns, read_csv, replace_table, write_csv

MAX_LENGTHS = {"crop": 100, "season": 50, "state": 100}
MISSING = r"\N"
# The backslash comes first when writing and last when reading.
ESCAPES = [("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r")]
FILE_SCHEMA = StructType(
    [StructField("source_id", LongType())]
    + [RAW_SCHEMA[c] for c in DATA_COLUMNS]
    + [StructField("data_quality_flag", StringType()), StructField("cleaning_notes", StringType())]
)
LINE_SCHEMA = StructType([*FILE_SCHEMA, StructField("checksum", LongType())])
CHANGED = "row:changed"


def _replaced(label: str, pairs: list[tuple[str, str]]) -> Column:
    c = F.col(label)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def _checksum() -> Column:
    """A hash of all values and of which are missing."""
    names = FILE_SCHEMA.names
    return F.xxhash64(*names, *[F.col(c).isNull() for c in names])


def write_hand_over(cleaned: DataFrame, path: str) -> str:
    """Write cleaned rows as CSV files with a header; ``id`` becomes ``source_id``."""
    rows = cleaned.withColumnRenamed("id", "source_id").select([F.col(f.name).cast(f.dataType) for f in FILE_SCHEMA])
    rows = rows.withColumn("checksum", _checksum()).withColumns({c: _replaced(c, ESCAPES) for c in LABELS})
    return write_csv(rows, path, null_value=MISSING, empty_value='""')


def read_hand_over(spark: SparkSession, path: str) -> DataFrame:
    """The rows of such files with their declared types, and ``reasons``: why a row doesn't fit the declared table.

    Nothing is cut or dropped: a label that is too long, a flag that isn't
    permitted, a value of another type and a row that differs from what was
    written each give a reason.
    """
    as_text = StructType([StructField(name, StringType()) for name in LINE_SCHEMA.names])
    lines = read_csv(spark, path, schema=as_text, null_value=MISSING)
    plain = lines.withColumns({c: _replaced(c, [(new, old) for old, new in reversed(ESCAPES)]) for c in LABELS})
    typed = apply_schema(plain, LINE_SCHEMA, MAX_LENGTHS, {"data_quality_flag": FLAG_ORDER}, "reasons")
    changed = F.when(~F.col("checksum").eqNullSafe(_checksum()), F.array(F.lit(CHANGED))).otherwise(F.array().cast("array<string>"))
    return typed.withColumn("reasons", F.concat("reasons", changed)).drop("checksum")


def hand_over_job(raw: DataFrame, target: str) -> DataFrame:
    """Clean ``raw``, pass it through CSV files and replace the tables below ``target``; returns the loaded table.

    ``crop_yield`` holds the rows that fit, with a new ``id`` and the load time;
    ``quarantine`` the others with their reasons; ``report`` the row counts.  If
    rows were lost or added on the way, the run fails and the tables stay as they are.
    """
    spark = raw.sparkSession
    work = run_dir(spark, "crop_hand_over")
    files = write_hand_over(clean_crop_yield(raw), f"{work}/csv")
    read_hand_over(spark, files).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    fits = F.size("reasons") == 0
    report = parsed.agg(
        F.count("*").alias("read_rows"),
        F.count_if(fits).alias("loaded_rows"),
        F.count_if(~fits).alias("quarantined_rows"),
        F.count_if(F.array_contains("reasons", CHANGED)).alias("changed_rows"),
    )
    read, written = report.first()["read_rows"], raw.count()
    if read != written:
        raise RuntimeError(f"{written} cleaned rows were written, but {read} were read back")
    replace_table(report, f"{target}/report")
    replace_table(parsed.where(~fits), f"{target}/quarantine")
    loaded = add_audit_columns(parsed.where(fits).drop("reasons"), ["source_id"])
    columns = ["id", *FILE_SCHEMA.names[1:], "created_at", "source_id"]
    return replace_table(loaded.select(columns), f"{target}/crop_yield")


def crop_cleaned_csv_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the hand-over into ``target`` (a new run folder below the shared folder by default)."""
    return hand_over_job(read_raw(spark, tables_dir), target or run_dir(spark, "crop_yield_loaded"))
