"""The hand-over through CSV files, and versions of returns.  All rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest

from furrow.plans import crop_hand_over
from furrow.plans.crop_history import return_history
from furrow.plans.crops import RAW_SCHEMA, clean_crop_yield
from furrow.session import run_dir

LABELS = [
    "Rice", None, "", "NA", "\\N", "\\n", "a\\sb", 'say "hi", twice', "line\nbreak", "cr\r", "\r\n", "\ttab\t", "Élan", "null",
    " ", '"', "\\", '\\"', "#x", "x" * 100, "y" * 101, "Rice",
]


def returns(spark, rows):
    """Rows from ``(id, crop, area, yield, day)``."""
    number = lambda v: None if v is None else Decimal(v)
    return spark.createDataFrame(
        [(i, c, 2000, None, c, number(a), None, None, None, None, number(y), datetime(2021, 2, d)) for i, c, a, y, d in rows], RAW_SCHEMA
    )


def test_labels_survive_and_long_ones_are_quarantined(spark):
    raw = returns(spark, [(i, c, "1.50", [None, "0", "-1", "5000.000001"][i % 4], 1) for i, c in enumerate(LABELS)])
    target = run_dir(spark, "hand-over-test")
    for _ in range(2):
        loaded = crop_hand_over.hand_over_job(raw, target)
        rows = {r.source_id: r for r in loaded.collect()}
        cleaned = {r.id: r for r in clean_crop_yield(raw).collect()}
        assert set(rows) == {i for i, c in enumerate(LABELS) if len(c or "") <= 100}
        same = ["crop", "crop_year", "season", "state", "area", "production", "yield", "data_quality_flag", "cleaning_notes"]
        assert all(rows[i][c] == cleaned[i][c] for i in rows for c in same)
        assert len({r.id for r in rows.values()}) == len(rows) and all(r.created_at for r in rows.values())
    held = spark.read.parquet(f"{target}/quarantine").collect()
    assert [(r.crop, r.reasons) for r in held] == [("y" * 101, ["crop:too_long", "state:too_long"])]
    assert spark.read.parquet(f"{target}/report").first().asDict() == {
        "read_rows": len(LABELS), "loaded_rows": len(LABELS) - 1, "quarantined_rows": 1, "changed_rows": 0,
    }


def test_altered_files_are_noticed(spark):
    path = crop_hand_over.write_hand_over(clean_crop_yield(returns(spark, [(1, "Rice", "1", "2", 1), (2, "Rye", "1", "2", 1)])), run_dir(spark, "altered"))
    lines = spark.read.text(path).where("value like '%Rice%' or value like 'source_id%'").selectExpr("replace(value, 'Rice', 'Ryce') as value")
    altered = run_dir(spark, "altered")
    lines.distinct().coalesce(1).orderBy("value", ascending=False).coalesce(1).write.text(altered)
    got = crop_hand_over.read_hand_over(spark, altered).collect()
    assert [(r.crop, r.reasons) for r in got] == [("Ryce", [crop_hand_over.CHANGED])]


def test_lost_rows_fail_the_run(spark, monkeypatch):
    raw, target = returns(spark, [(i, "Rice", "1", "2", 1) for i in range(5)]), run_dir(spark, "lost-test")
    crop_hand_over.hand_over_job(raw, target)
    whole = crop_hand_over.read_hand_over
    monkeypatch.setattr(crop_hand_over, "read_hand_over", lambda spark, path: whole(spark, path).limit(3))
    with pytest.raises(RuntimeError):
        crop_hand_over.hand_over_job(raw, target)
    assert spark.read.parquet(f"{target}/crop_yield").count() == 5


def test_versions_of_returns(spark):
    raw = returns(spark, [
        (1, "Rice", "1", "2", 1), (2, " Rice ", "1", "2", 2), (3, "Rice", "1", None, 3), (4, "Rice", "1", None, 4),
        (6, "Rice", "1", "2", 5), (5, "Rice", "9", "9", 5), (7, None, None, None, 1), (8, None, None, None, 2), (9, "rice", "1", "2", 1),
    ])
    got = sorted((r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day) for r in return_history(raw).collect())
    assert got == [(1, 1, 1, 3), (3, 2, 3, 5), (6, 3, 5, None), (7, 1, 1, None), (9, 1, 1, None)]
