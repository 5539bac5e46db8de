"""Joins that stay balanced when one key holds much of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Column, salt: Column) -> DataFrame:
    """Inner join of ``rows`` with a table that has few rows for each key.

    Rows of one key are dealt over ``SALTS`` tasks by ``salt``, a whole number
    that differs between them; each row of ``lookup`` is sent to all of those.
    """
    dealt = rows.withColumn("_salt", F.pmod(salt.cast("long"), F.lit(SALTS)).cast("int"))
    repeated = lookup.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(repeated, on & (F.col("_salt") == F.col("_lookup_salt"))).drop("_salt", "_lookup_salt")
