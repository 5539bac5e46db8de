"""Shared test helpers."""

from __future__ import annotations

import math

from furrow.plans import (
    crop_dashboard,
    crop_eda,
    crop_feed,
    crop_history,
    crop_label_audit,
    crop_labels,
    crop_review,
    crops,
    menu,
)
from furrow.streaming import incremental

MODULES = (
    crops, crop_dashboard, crop_eda, crop_feed, crop_history, crop_label_audit, crop_labels, crop_review, menu, incremental
)


def query_function(name: str):
    """The ``(spark, tables_dir)`` function of a query, found by its name in the plan modules."""
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


def approx(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
