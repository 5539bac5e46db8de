"""Label comparison, resolved yields and reporting progress on small made-up tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from furrow.plans import crop_label_audit, crop_progress, crop_review, crops

ROW = {"id": 1, "crop": "Rice", "crop_year": 2001, "season": "Kharif", "state": "Goa", "area": 10, "production": 25,
       "annual_rainfall": 1, "fertilizer": 1, "pesticide": 1, "yield": 2.5, "created_at": datetime(2024, 1, 5)}


def table(spark, *changes):
    rows = [ROW | {"id": i} | c for i, c in enumerate(changes)]
    plain = spark.createDataFrame(
        [tuple(None if r[f.name] is None else r[f.name] if f.name == "created_at" else str(r[f.name]) for f in crops.RAW_SCHEMA) for r in rows],
        ", ".join(f"`{f.name}` {'timestamp' if f.name == 'created_at' else 'string'}" for f in crops.RAW_SCHEMA),
    )
    return plain.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in crops.RAW_SCHEMA])


def test_labels_compare_without_case_and_accents_but_with_spaces(spark):
    raw = table(
        spark, {"crop": "Sérande"}, {"crop": "SERANDE"}, {"crop": "serande "}, {"crop": "se-rande"}, {"crop": None},
        {"season": " KHARIF"}, {"season": None}, {"season": "Kharif\t"},
    )
    got = {r.measure: (r.exact_count, r.source_count) for r in crop_label_audit.label_comparison(raw).collect()}
    assert got == {
        "unique_crops": (5, 4), "unique_states": (1, 1), "unique_seasons": (3, 3), "season_groups": (4, 3), "duplicate_keys": (0, 1),
    }
    empty = crop_label_audit.label_comparison(raw.limit(0)).collect()
    assert sorted((r.measure, r.exact_count, r.source_count) for r in empty) == sorted((m, 0, 0) for m in crop_label_audit.MEASURES)


def test_flagged_yields_are_judged_by_production_and_area(spark, tmp_path):
    raw = table(
        spark, {"yield": 2500}, {"yield": 8000, "production": 80000}, {"yield": 0, "production": 0}, {"yield": 0},
        {"yield": -1, "area": 0}, {"yield": 5000, "production": None}, {"yield": 7}, {"yield": None},
    )
    got = {r.id: (r.verdict, r.resolved_yield) for r in crop_review.flagged_resolution_job(raw, str(tmp_path / "t")).collect()}
    assert got == {
        0: ("entry_error", 2.5), 1: ("confirmed", 8000.0), 2: ("crop_failure", 0.0), 3: ("entry_error", 2.5),
        4: ("undecided", None), 5: ("undecided", None),
    }
    stored = {r.id: r["yield"] for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    assert stored == {0: 2.5, 1: 8000.0, 2: 0.0, 3: 2.5, 4: -1.0, 5: 5000.0, 6: 7.0, 7: None}


def test_progress_of_many_loads_is_that_of_one(spark, sf001, tmp_path):
    raw = crops.read_raw(spark, sf001)
    crop_progress.record_load(raw, str(tmp_path / "one"))
    for part in range(3):
        crop_progress.record_load(raw.where(F.col("id") % 3 == part), str(tmp_path / "many"), f"part-{part}")
    one, many = (sorted(map(str, crop_progress.reporting_progress(spark, str(tmp_path / s)).collect())) for s in ("one", "many"))
    assert one == many
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        crop_progress.record_load(raw, str(tmp_path / "many"), "part-1")


def test_progress_is_close_to_the_exact_count(spark, sf001):
    returns, loads = {}, {}
    for r in crops.read_raw(spark, sf001).select("*", F.date_format("created_at", "yyyy-MM-01").alias("month")).collect():
        loads.setdefault((r.crop_year, r.month), []).append(tuple(r[c] and r[c].strip(" ") for c in crops.LABELS))
    got = crop_progress.crop_reporting_progress(spark, sf001).collect()
    assert len(got) == len(loads)
    before = {}
    for r in sorted(got, key=lambda r: (str(r.crop_year), r.month)):
        new = loads[r.crop_year, str(r.month)]
        seen = returns.setdefault(r.crop_year, [])
        seen += new
        assert (r.new_rows, r.rows_so_far) == (len(new), len(seen))
        assert abs(r.returns_so_far - len(set(seen))) <= round(0.05 * len(set(seen)))
        assert before.get(r.crop_year, 0) <= r.returns_so_far <= r.rows_so_far
        before[r.crop_year] = r.returns_so_far
