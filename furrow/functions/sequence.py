"""Dense 1..N positions in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted on the order keys; each
partition numbers its own rows and adds the sizes of all earlier partitions,
a table with one row per partition.  The numbered partitions are
checkpointed first: the sizes and the numbering must come from the same
partitioning, and range bounds are re-sampled on every execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_sequence(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "seq",
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` following ``order``.

    ``order`` should be a total order (end it with a unique key) when ties must
    be numbered reproducibly.  Each partition is numbered inside one task, so a
    retried task renumbers exactly its own range.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        F.col("_pid").alias("_o_pid"),
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    base = start if isinstance(start, Column) else F.lit(int(start))
    # One row per partition: the offsets table is bounded by the partition count.
    out = ordered.join(F.broadcast(offsets), ordered["_pid"] == offsets["_o_pid"], "inner")
    return out.withColumn(name, (base + F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_o_pid", "_off"
    )


def with_prefix_offsets(df: DataFrame, order: str, size: str, name: str = "offset", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before this one in ``order`` (unique keys).

    Meant for a reduced table (one row per file, say).  Rows are
    range-partitioned on ``order`` and checkpointed; each partition sums its
    own rows with a window inside the partition, and the totals of earlier
    partitions (one row per partition) are added.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(size).over(before), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(size).alias("_total"))
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"),
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition: bounded by the partition count.
    out = local.join(F.broadcast(offsets), local["_pid"] == offsets["_o_pid"], "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_o_pid", "_off")
