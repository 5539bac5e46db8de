"""Food groups: sound assignments, a low sum of squares, and odd tables."""

import os

import numpy as np
import pytest

from furrow.plans import menu_groups
from furrow.plans.menu import NUTRIENTS, read_menu

SCHEMA = "row_no long, item string, calories long, total_fat double, protein long, carbohydrates long, sodium long, sugars long"


def restarted_means(points, groups, draw, rounds=30):
    """The lowest sum of squares that plain k-means finds from many starts."""
    best = np.inf
    for _ in range(rounds):
        centres = points[draw.integers(len(points))][None]
        while len(centres) < groups:
            away = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[draw.choice(len(points), p=away / away.sum())]])
        for _ in range(40):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(groups)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_groups_are_close_and_near_the_best(spark, data_root, scratch_dir, scale):
    menu = read_menu(spark, os.path.join(data_root, scale))
    target = os.path.join(scratch_dir, "groups")
    got = menu_groups.food_groups(menu, target).toPandas().set_index("row_no")
    frame = menu.select("row_no", *NUTRIENTS).toPandas().set_index("row_no").astype(float)
    complete = frame.dropna()
    assert len(got) == len(frame) and set(got.index[got.food_group.isna()]) == set(frame.index) - set(complete.index)
    points = ((complete - complete.mean()) / complete.std(ddof=0)).to_numpy()
    own = got.loc[complete.index, "food_group"].to_numpy().astype(int) - 1
    centres = np.array([points[own == k].mean(axis=0) for k in range(8)])
    away = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    mine = away[np.arange(len(own)), own]
    assert np.allclose(mine, got.loc[complete.index, "distance"].to_numpy())
    assert (mine <= away.min(axis=1) + 1e-9).mean() >= 0.98
    assert (mine**2).sum() <= 1.15 * restarted_means(points, 8, np.random.default_rng(21))
    described = spark.read.parquet(target).toPandas()
    assert described["rows"].sum() == len(complete) and len(described) == 8


def test_few_combinations_are_groups_of_their_own(spark, scratch_dir):
    rows = [(i, "x", 100 * (i % 3), 1.0, 5, 7, i % 2, 0) for i in range(20)] + [(50, "y", None, 1.0, 5, 7, 1, 0), (51, "z", 1, float("nan"), 5, 7, 1, 0)]
    got = menu_groups.food_groups(spark.createDataFrame(rows, SCHEMA), os.path.join(scratch_dir, "few")).collect()
    groups = {r.row_no: r.food_group for r in got}
    assert len(got) == 22 and groups[50] is None and groups[51] is None
    assert len({groups[i] for i in range(20)}) == 6 and all(groups[i] == groups[i % 6] for i in range(20))
    assert all(r.distance == 0 for r in got if r.row_no < 50)
    assert menu_groups.food_groups(spark.createDataFrame([], SCHEMA), os.path.join(scratch_dir, "none")).collect() == []
