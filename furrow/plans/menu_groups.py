"""Food groups: menu items clustered by their nutrition.

Items are compared by six nutrients, each standardised over all complete rows.
Rows with equal nutrients count as one point with a weight, so repeated rows cost
nothing.  Spark's k-means starts from well-spread points; several starts are
tried, and the grouping with the smallest sum of squared distances is kept.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.menu import NUTRIENTS, ORDER, read_menu
from furrow.session import materialize, run_dir

STARTS = 6


def standardised(menu: DataFrame) -> DataFrame:
    """The complete rows' different nutrient combinations: ``NUTRIENTS`` as doubles, ``weight`` (rows) and ``point``."""
    values = [F.col(c).cast("double").alias(c) for c in NUTRIENTS]
    finite = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in NUTRIENTS])
    points = materialize(menu.select(values).where(finite).groupBy(NUTRIENTS).agg(F.count("*").cast("double").alias("weight")))
    weighted = lambda column: F.sum(column * F.col("weight")) / F.sum("weight")
    means = points.agg(*[weighted(F.col(c)).alias(c) for c in NUTRIENTS]).first()
    if means[0] is None:
        return points.withColumn("point", F.array().cast("array<double>"))
    spread = points.agg(*[F.sqrt(weighted((F.col(c) - means[c]) ** 2)).alias(c) for c in NUTRIENTS], *[F.count_distinct(c).alias(f"_{c}") for c in NUTRIENTS]).first()
    scaled = [(F.col(c) - means[c]) / spread[c] if spread[f"_{c}"] > 1 else F.lit(0.0) for c in NUTRIENTS]
    return points.withColumn("point", F.array(*scaled))


def grouped_points(points: DataFrame, groups: int) -> DataFrame:
    """Add ``food_group``, from 1 to ``groups``, to the points of :func:`standardised`."""
    few = points.select(*NUTRIENTS).limit(groups + 1).collect()
    if len(few) <= groups:
        # Each combination is a group of its own.
        number = reduce(
            lambda found, i: F.when(reduce(lambda a, b: a & b, [F.col(c) == few[i][c] for c in NUTRIENTS]), i + 1).otherwise(found),
            range(len(few)), F.lit(None).cast("int"),
        )
        return points.withColumn("food_group", number)
    columns = [f"_{c}" for c in NUTRIENTS]
    flat = points.select("*", *[F.col("point")[i].alias(name) for i, name in enumerate(columns)])
    vectors = materialize(VectorAssembler(inputCols=columns, outputCol="_vector").transform(flat).drop(*columns))
    means = KMeans(k=groups, featuresCol="_vector", weightCol="weight", predictionCol="_group", maxIter=100, tol=1e-6, initSteps=5)
    models = [means.copy({means.seed: start}).fit(vectors) for start in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).withColumn("food_group", F.col("_group") + 1).drop("_vector", "_group")


def food_groups(menu: DataFrame, target: str, groups: int = 8) -> DataFrame:
    """Every menu row's group and its distance to the group's mean; null for rows that lack a nutrient.

    A table at ``target`` describes the groups: rows and mean nutrients.
    """
    points = materialize(grouped_points(standardised(menu), groups))
    mean = lambda column: (F.sum(column * F.col("weight")) / F.sum("weight"))
    centre = F.array(*[mean(F.col("point")[i]) for i in range(len(NUTRIENTS))]).alias("_centre")
    described = materialize(
        points.groupBy("food_group").agg(F.sum("weight").cast("long").alias("rows"), *[mean(F.col(c)).alias(c) for c in NUTRIENTS], centre)
    )
    described.drop("_centre").coalesce(1).write.mode("overwrite").parquet(target)
    squares = F.zip_with("point", "_centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    # One row for each group.
    placed = points.join(F.broadcast(described.select("food_group", "_centre")), "food_group")
    placed = placed.select(*[F.col(c).alias(f"_{c}") for c in NUTRIENTS], "food_group", distance.alias("distance"))
    same = [F.col(c).cast("double") == F.col(f"_{c}") for c in NUTRIENTS]
    return menu.select(ORDER, "item", *NUTRIENTS).join(placed, same, "left").select(ORDER, "item", "food_group", "distance")


def menu_food_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return food_groups(read_menu(spark, tables_dir), os.path.join(out_dir or run_dir(spark, "menu_food_groups"), "groups"))
