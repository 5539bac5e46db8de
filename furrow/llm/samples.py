"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = 1 << 40


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sample_by_label(rows: DataFrame, label: str, most: int, *identity: str) -> DataFrame:
    """At most ``most`` rows for each value of ``label``, chosen by a hash of the columns ``identity``.

    Each label's number of rows tells below which hash its sample lies, with
    some to spare, so that hardly any other row leaves its task.  Every label
    has a row in the sample, however rare it is.
    """
    hashed = rows.withColumn("_hash", F.pmod(F.xxhash64(*identity), F.lit(_RANGE)))
    limits = hashed.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"), F.min("_hash").alias("_least"))
    near = (F.col("_hash") == F.col("_least")) | (F.col("_hash") * F.col("_rows").cast("double") < (1.3 * most + 50) * _RANGE)
    # One row for each label.
    close = hashed.join(F.broadcast(limits), F.col(label) == F.col("_label")).where(near)
    ranked = close.withColumn("_rank", F.row_number().over(Window.partitionBy("_label").orderBy("_hash")))
    return ranked.where(F.col("_rank") <= most).select(*rows.columns, "_hash")
