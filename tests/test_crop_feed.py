"""Parsing, validation and loading of delivered crop CSV lines."""

import datetime as dt
import os
from decimal import Decimal

from furrow.plans import crop_feed

HEADER = "crop,crop_year,season,state,area,production,annual_rainfall,fertilizer,pesticide,yield"
T1 = dt.datetime(2021, 1, 5, 8, 0, 0)
T2 = dt.datetime(2023, 6, 1, 9, 30, 0)

# Made-up delivered lines, one per rule, as (line_no, text, expected reason or None when accepted).
LINES = [
    (1, "﻿" + HEADER, "header"),
    (2, "Rice,2000,Kharif     ,A,1.50,10,100.00,5.00,1.00,6.666667", None),
    (3, '"Masoor, whole",2001,Rabi,B,NA,,NA,1,2,0.5\r', None),
    (4, "Rice,2000,Kharif,A,1,2,3,4,5", "field_count"),
    (5, "Rice,2000,Kharif,A,1,2,3,4,5,6,7", "field_count"),
    (6, '"Rice,2000,Kharif,A,1,2,3,4,5,6', "field_count"),
    (7, "x" * 101 + ",2000,Kharif,A,1,2,3,4,5,6", "too_long"),
    (8, "Rice,20x0,Kharif,A,1,2,3,4,5,6", "bad_number"),
    (9, "Rice,2000,Kharif,A,12.5.1,2,3,4,5,6", "bad_number"),
    (10, "Rice,2000,Kharif,A,1.234,2,3,4,5,6", "bad_number"),
    (11, "", "blank"),
    (12, "\r", "blank"),
    (13, "Rice,2000,Kharif,A,1,2,3,4,5,1.1234567", "bad_number"),
    (14, "Rice,99999999999,Kharif,A,1,2,3,4,5,6", "bad_number"),
    (15, '"He said ""hi""",2000,Kharif,A,1,2,3,4,5,6', None),
    (16, "Rice,2000,Kharif,A,-,2,3,4,5,6", "bad_number"),
    (17, "NA,2000,,A,1,2,3,4,5,6", None),
    (18, "y" * 100 + ",2000,Kharif,A,1,2,3,4,5,6", None),
    (19, "Rice,2000," + "s" * 51 + ",A,1,2,3,4,5,6", "too_long"),
    (20, "Rice,2000,Kharif,A,1,2,3,4,5,n/a", "bad_number"),
]
FILE = "returns/2000/A_1.csv"


def feed_rows():
    rows = [(FILE, n, text, T1) for n, text, _ in LINES]
    rows += [(FILE, 2, LINES[1][1], T2), (FILE, 3, LINES[2][1], T2)]  # a later re-delivery of two lines
    rows += [(FILE, 15, LINES[14][1], T1)]  # a line stored twice
    rows += [("returns/2000/B_1.csv", 1, "crop,year", T1), ("returns/2000/B_1.csv", 2, LINES[1][1], T1)]
    rows += [("returns/2000/C_1.csv", 2, LINES[1][1], T1)]  # header missing
    return rows


def feed_df(spark, rows=None):
    return spark.createDataFrame(rows or feed_rows(), "file_name string, line_no bigint, line string, received_at timestamp")


def test_reasons_follow_rule_order(spark):
    parsed = crop_feed.classify(crop_feed.first_deliveries(feed_df(spark))).where(f"file_name = '{FILE}'")
    got = {r.line_no: (r.kind, r.reason) for r in parsed.collect()}
    for n, _, expected in LINES:
        kind, reason = got[n]
        if expected in ("header", "blank"):
            assert kind == expected, n
        else:
            assert kind == "data" and reason == expected, (n, reason)


def test_accepted_values_are_typed(spark):
    parsed = crop_feed.accepted_lines(crop_feed.classify(crop_feed.first_deliveries(feed_df(spark))))
    rows = {(r.file_name, r.line_no): r for r in parsed.collect()}
    r2 = rows[(FILE, 2)]
    assert (r2.crop, r2.crop_year, r2.season, r2.area, r2["yield"]) == ("Rice", 2000, "Kharif     ", Decimal("1.50"), Decimal("6.666667"))
    r3 = rows[(FILE, 3)]
    assert (r3.crop, r3.area, r3.production, r3.annual_rainfall) == ("Masoor, whole", None, None, None)
    assert rows[(FILE, 15)].crop == 'He said "hi"'
    assert (rows[(FILE, 17)].crop, rows[(FILE, 17)].season) == (None, None)
    assert len(rows[(FILE, 18)].crop) == 100


def test_load_and_quarantine_split_the_data_lines(spark, scratch_dir):
    lines = feed_df(spark)
    loaded = crop_feed.feed_load_job(lines, os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "q"))
    keys = sorted((r.file_name, r.line_no) for r in loaded.collect())
    assert keys == sorted([(FILE, n) for n, _, e in LINES if e is None] + [("returns/2000/B_1.csv", 2), ("returns/2000/C_1.csv", 2)])
    ordered = sorted((r.file_name, r.line_no, r.id) for r in loaded.collect())
    ids = [i for _, _, i in ordered]
    assert len(set(ids)) == len(ids) and ids == sorted(ids) and ids[0] > 0
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "q"))
    rejected = {r.line_no: r.reason for r in quarantine.collect()}
    assert rejected == {n: e for n, _, e in LINES if e not in (None, "header", "blank")}
    assert quarantine.where("line_no = 7").first().line == LINES[6][1]


def test_delivery_summary(spark):
    s = {r.file_name: r for r in crop_feed.delivery_summary(feed_df(spark)).collect()}
    a = s[FILE]
    assert (a.deliveries, a.first_received, a.last_received) == (2, T1, T2)
    assert (a.data_lines, a.accepted, a.rejected, a.header_ok) == (17, 5, 12, True)
    assert s["returns/2000/B_1.csv"].header_ok is False
    assert s["returns/2000/C_1.csv"].header_ok is False and s["returns/2000/C_1.csv"].accepted == 1


def test_loaded_rows_match_reference_sql(spark, sf001, scratch_dir):
    from compare import diff_rows, duckdb_rows
    from furrow.plans.reference_sql import load

    lines = crop_feed.read_feed(spark, sf001)
    loaded = crop_feed.feed_load_job(lines, os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "q"))
    cols, expected = duckdb_rows(load("feed_accepted_rows"), sf001)
    got = [tuple(r) for r in loaded.select(*cols).collect()]
    assert diff_rows(got, expected) == []
    assert loaded.select("id").distinct().count() == loaded.count()


def test_very_long_quoted_fields_are_checked_without_failing(spark):
    # Made-up lines: a 300,000-character quoted crop (too long, but well formed), a quoted
    # crop of doubled quotes, and a quoted field left open at the end of the line.
    long_crop = '"' + "ab" * 150_000 + '"'
    quotes = '"' + '""' * 40 + '"'
    rows = [
        (FILE, 1, HEADER, T1),
        (FILE, 2, long_crop + ",2000,Kharif,A,1,2,3,4,5,6", T1),
        (FILE, 3, quotes + ",2000,Kharif,A,1,2,3,4,5,6", T1),
        (FILE, 4, "Rice,2000,Kharif,A,1,2,3,4,5," + '"' + "7" * 100_000, T1),
    ]
    parsed = crop_feed.classify(crop_feed.first_deliveries(feed_df(spark, rows)))
    got = {r.line_no: (r.reason, r.crop) for r in parsed.where("kind = 'data'").collect()}
    assert got[2] == ("too_long", "ab" * 150_000)
    assert got[3] == (None, '"' * 40)
    assert got[4][0] == "field_count"
