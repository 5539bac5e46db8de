"""Healthier swaps against a search through all pairs."""

import time
from fractions import Fraction

import numpy as np
import pandas as pd

from furrow.plans import menu_swaps

SCHEMA = "row_no long, category string, item string, calories long, protein long, sodium long"


def all_pairs(rows):
    found = {}
    good = [r for r in rows if r[1] is not None and None not in r[3:] and r[3] > 0]
    for n, category, item, calories, protein, sodium in rows:
        found[n] = (n, item, None, None, None, None)
        if category is None or None in (calories, protein, sodium) or calories <= 0:
            continue
        better = [
            (abs(r[3] - calories), -Fraction(r[4], r[3]), r[5], r[0], r)
            for r in good if r[1] == category and r[5] < sodium and r[4] * calories > protein * r[3]
        ]
        if better:
            swap = min(better)[4]
            found[n] = (n, item, swap[0], swap[2], swap[3] - calories, swap[5] - sodium)
    return found


def test_swaps_equal_a_search_through_all_pairs(spark):
    draw = np.random.default_rng(19)
    maybe = lambda value: None if draw.random() < 0.04 else int(value)
    rows = []
    for i in range(900):
        category = [None, "A", "a", "B ", "B"][draw.integers(5)]
        rows.append((i, category, f"é{i}", maybe(draw.integers(-1, 40) * 10), maybe(draw.integers(-2, 12)), maybe(draw.integers(0, 15))))
    rows += [(1000 + i, *row[1:]) for i, row in enumerate(rows[:60])]
    rows += [(2000, "big", "x", 3 * 10**9, 10**9 + 1, 5), (2001, "big", "y", 3 * 10**9 + 3, 10**9 + 2, 4), (2002, "alone", "z", 5, 5, 5)]
    swaps = menu_swaps.healthier_swaps(spark.createDataFrame(rows, SCHEMA))
    got = swaps.collect()
    assert swaps.count() == swaps.select("row_no").count() == len(rows)
    assert len(got) == len(rows) and {r.row_no: tuple(r) for r in got} == all_pairs(rows)
    assert menu_swaps.healthier_swaps(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_category_of_100000_rows(spark):
    draw = np.random.default_rng(20)
    n = 100_000
    frame = pd.DataFrame({
        "row_no": np.arange(n), "category": "one", "item": "x", "calories": draw.integers(1, 2000, n),
        "protein": draw.integers(0, 100, n), "sodium": draw.integers(0, 4000, n),
    })
    begun = time.monotonic()
    got = menu_swaps.healthier_swaps(spark.createDataFrame(frame, SCHEMA)).toPandas().set_index("row_no")
    assert time.monotonic() - begun < 120 and len(got) == n
    for i in draw.integers(0, n, 200):
        row = frame.iloc[i]
        better = frame[(frame.sodium < row.sodium) & (frame.protein * row.calories > row.protein * frame.calories)]
        if better.empty:
            assert pd.isna(got.loc[i, "swap_row_no"])
            continue
        away = (better.calories - row.calories).abs()
        near = better[away == away.min()]
        near = near.assign(ratio=-(near.protein / near.calories)).sort_values(["ratio", "sodium", "row_no"])
        assert got.loc[i, "swap_row_no"] == near.iloc[0].row_no
