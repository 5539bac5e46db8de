"""Standard spellings of crop labels.  The labels are made up for the tests."""

from datetime import datetime

from furrow.plans.crop_labels import standard_labels_job, standard_spellings, with_standard_labels
from furrow.plans.crops import RAW_SCHEMA
from furrow.session import run_dir

CROPS = ["Rice", "Rice ", "rice", "Red  gram", "red gram", "\t", None, "Élan", "élan", "Elan", "Rice"]


def raw_rows(spark, crops=CROPS):
    rest = [None] * 6 + [datetime(2021, 2, 1)]
    return spark.createDataFrame([(i, c, 2000, "Rabi\t", None, *rest) for i, c in enumerate(crops)], RAW_SCHEMA)


def test_most_frequent_tidy_spelling_wins(spark):
    got = {(r["column"], r.label): (r.standard, r.row_count) for r in standard_spellings(raw_rows(spark)).collect()}
    assert got == {
        ("crop", "Rice"): ("Rice", 2), ("crop", "Rice "): ("Rice", 1), ("crop", "rice"): ("Rice", 1),
        ("crop", "Red  gram"): ("Red gram", 1), ("crop", "red gram"): ("Red gram", 1), ("crop", "\t"): ("", 1),
        ("crop", "Élan"): ("Élan", 1), ("crop", "élan"): ("Élan", 1), ("crop", "Elan"): ("Elan", 1),
        ("season", "Rabi\t"): ("Rabi", len(CROPS)),
    }


def test_written_table_keeps_all_rows_and_is_stable(spark):
    raw, folder = raw_rows(spark), run_dir(spark, "labels-test")
    standard_labels_job(raw, folder)
    written = spark.read.parquet(f"{folder}/crop_yield_standard")
    expected = ["Rice", "Rice", "Rice", "Red gram", "Red gram", "", None, "Élan", "Élan", "Elan", "Rice"]
    assert written.columns == raw.columns
    assert [r.crop for r in written.orderBy("id").collect()] == expected
    again = with_standard_labels(written, standard_spellings(written))
    assert sorted(again.collect(), key=lambda r: r.id) == sorted(written.collect(), key=lambda r: r.id)


def test_no_rows(spark):
    assert standard_spellings(raw_rows(spark, [])).count() == 0
