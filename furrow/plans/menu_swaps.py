"""Healthier swaps: for every menu item a similar one with more protein per calorie and less sodium.

Only few items of a category can be anyone's swap.  Among those with the same
calories, one matters only if no other has at least as much protein with no more
sodium; what is left is a staircase of rising sodium and protein.  The
staircases of a category, sorted by calories, are searched outwards from each
item's own calories, one level at a time, and a search ends at the first level
with a swap.

Items are searched for in slices, so that a large category is spread over many
tasks; each slice gets the category's staircases.  Their size depends on how many
different calories and sodium values the category has, not on its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.joins import SALTS
from furrow.plans.menu import read_menu

FACTS = ["category", "calories", "protein", "sodium"]


def _staircases(eligible: DataFrame) -> DataFrame:
    """The rows that can be a swap, with the smallest ``row_no`` of equal ones."""
    same = eligible.groupBy("category", "calories", "sodium").agg(
        F.min(F.struct((-F.col("protein")).alias("less"), "row_no", "item")).alias("best")
    )
    steps = same.select("category", "calories", "sodium", (-F.col("best.less")).alias("protein"), "best.row_no", "best.item")
    before = Window.partitionBy("category", "calories").orderBy("sodium").rowsBetween(Window.unboundedPreceding, -1)
    highest = steps.withColumn("_highest", F.max("protein").over(before))
    return highest.where(F.col("_highest").isNull() | (F.col("protein") > F.col("_highest"))).drop("_highest")


def nearest_better(items: pd.DataFrame, steps: pd.DataFrame) -> np.ndarray:
    """For each item the place of its swap in ``steps``, or -1; both hold calories, protein and sodium of one category.

    ``steps`` are staircases, sorted by calories and sodium.
    """
    exact = object if max(f[c].abs().max() for f in (items, steps) for c in ("calories", "protein")) >= 1 << 31 else np.int64
    calories, protein, sodium = (steps[c].to_numpy() for c in ("calories", "protein", "sodium"))
    wide_calories, wide_protein = calories.astype(exact), protein.astype(exact)
    own_calories, own_sodium = items["calories"].to_numpy(), items["sodium"].to_numpy()
    wide_own, own_protein = own_calories.astype(exact), items["protein"].to_numpy().astype(exact)
    levels, first = np.unique(calories, return_index=True)
    first = np.append(first, len(calories))
    # Level and sodium in one sortable number.
    kinds = np.unique(sodium)
    key = np.repeat(np.arange(len(levels)), np.diff(first)) * (len(kinds) + 1) + np.searchsorted(kinds, sodium)
    rank = np.searchsorted(kinds, own_sodium)

    def step_of(who: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The most protein with less sodium at a level, where that is more per calorie."""
        inside = (level >= 0) & (level < len(levels))
        level = np.where(inside, level, 0)
        at = np.searchsorted(key, level * (len(kinds) + 1) + rank[who]) - 1
        inside &= at >= first[level]
        at = np.where(inside, at, 0)
        better = wide_protein[at] * wide_own[who] > own_protein[who] * wide_calories[at]
        return np.where(inside & better.astype(bool), at, -1)

    found = np.full(len(items), -1)
    # Items that no step anywhere beats are not searched for; rounding may let some through, which then find nothing.
    order = np.argsort(sodium, kind="stable")
    best = np.append(-np.inf, np.maximum.accumulate((protein / calories)[order]))
    hope = best[np.searchsorted(sodium[order], own_sodium)] * (1 + 1e-12 * np.sign(best[np.searchsorted(sodium[order], own_sodium)]))
    who = np.flatnonzero(hope >= items["protein"].to_numpy() / own_calories)
    right = np.searchsorted(levels, own_calories[who])
    left = right - 1
    while len(who):
        far = np.iinfo(np.int64).max
        up = np.where(right < len(levels), levels[np.minimum(right, len(levels) - 1)] - own_calories[who], far)
        down = np.where(left >= 0, own_calories[who] - levels[np.maximum(left, 0)], far)
        above = step_of(who, np.where(up <= down, right, -1))
        below = step_of(who, np.where(down <= up, left, -1))
        # At equal distance: more protein per calorie, then less sodium, then the smaller number.
        a, b = np.maximum(above, 0), np.maximum(below, 0)
        more, less = wide_protein[b] * wide_calories[a], wide_protein[a] * wide_calories[b]
        numbers = steps["row_no"].to_numpy()
        tie = (sodium[b] < sodium[a]) | ((sodium[b] == sodium[a]) & (numbers[b] < numbers[a]))
        lower = (above < 0) | ((below >= 0) & ((more > less) | ((more == less) & tie)).astype(bool))
        found[who] = np.where(lower, below, above)
        right, left = right + (up <= down), left - (down <= up)
        going = (found[who] < 0) & ((right < len(levels)) | (left >= 0))
        who, right, left = who[going], right[going], left[going]
    return found


def healthier_swaps(menu: DataFrame) -> DataFrame:
    """Every menu row with its swap: the one closest in calories that has more protein per calorie and less sodium.

    Of equally close ones that with more protein per calorie counts, then that
    with less sodium, then the one delivered first.  Rows without a category,
    protein, sodium or calories above zero neither get a swap nor are one.
    """
    eligible = menu.where("category is not null and protein is not null and sodium is not null and calories > 0")
    asked = eligible.select(*FACTS).distinct().withColumn("slice", F.pmod(F.xxhash64(*FACTS[1:]), F.lit(SALTS)).cast("int"))
    offered = _staircases(eligible).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    # Both sides come from the same columns; with names of their own, Spark keeps them apart.
    offered = offered.toDF(*[f"_{c}" for c in offered.columns])

    def search(items: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.rename(columns=lambda c: c[1:]).sort_values(["calories", "sodium"], ignore_index=True)
        at = nearest_better(items, steps) if len(items) else np.zeros(0, int)
        chosen = steps.iloc[at[at >= 0]]
        result = items.loc[at >= 0, FACTS].reset_index(drop=True)
        for name, column in (("swap_row_no", "row_no"), ("swap_item", "item"), ("_calories", "calories"), ("_sodium", "sodium")):
            result[name] = chosen[column].to_numpy()
        return result

    schema = "category string, calories long, protein long, sodium long, swap_row_no long, swap_item string, _calories long, _sodium long"
    swaps = asked.groupBy("category", "slice").cogroup(offered.groupBy("_category", "_slice")).applyInPandas(search, schema)
    return menu.join(swaps, FACTS, "left").select(
        "row_no", "item", "swap_row_no", "swap_item",
        (F.col("_calories") - F.col("calories")).alias("calories_change"), (F.col("_sodium") - F.col("sodium")).alias("sodium_change"),
    )


def menu_healthier_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return healthier_swaps(read_menu(spark, tables_dir))
