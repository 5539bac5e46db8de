"""The incremental jobs end with the batch results and survive stops and replays."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrow.plans import crop_feed, crops
from furrow.streaming import incremental

from test_crop_feed import feed_rows

RAW_ARROW = pa.schema(
    [
        ("id", pa.int64()), ("crop", pa.string()), ("crop_year", pa.int32()), ("season", pa.string()),
        ("state", pa.string()), ("area", pa.decimal128(15, 2)), ("production", pa.int64()),
        ("annual_rainfall", pa.decimal128(10, 2)), ("fertilizer", pa.decimal128(15, 2)),
        ("pesticide", pa.decimal128(15, 2)), ("yield", pa.decimal128(15, 6)), ("created_at", pa.timestamp("us")),
    ]
)
FEED_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("received_at", pa.timestamp("us"))])


def raw_batch(start, n, loaded_at):
    names = ["id", "crop", "crop_year", "season", "state", "area", "production", "annual_rainfall", "fertilizer", "pesticide", "yield", "created_at"]
    rows = []
    for i in range(start, start + n):
        y = [Decimal("0"), Decimal("2.5"), Decimal("-1"), Decimal("1500"), None][i % 5]
        rows.append(dict(zip(names, [i, f" crop{i % 3} ", 1997 + i % 24, "Rabi   ", "State", Decimal("1.00"), i,
                                     Decimal("100.00"), Decimal("1.00"), Decimal("1.00"), y, loaded_at])))
    return pa.Table.from_pylist(rows, schema=RAW_ARROW)


def land(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_clean_stream_resumes_and_replays_without_repeats(spark, scratch_dir):
    src, out, cp = (os.path.join(scratch_dir, p) for p in ("src", "out", "cp"))
    land(raw_batch(1, 40, dt.datetime(2021, 2, 1)), src, "a.parquet")
    incremental.start_clean_stream(spark, src, out, cp).awaitTermination()
    land(raw_batch(41, 30, dt.datetime(2024, 12, 30)), src, "b.parquet")  # a late submission
    land(raw_batch(71, 30, dt.datetime(2021, 2, 3)), src, "c.parquet")
    incremental.start_clean_stream(spark, src, out, cp, max_files_per_trigger=1).awaitTermination()
    drop_last_commit(cp)  # the job stopped after writing its last batch but before committing it
    incremental.start_clean_stream(spark, src, out, cp).awaitTermination()
    got = incremental.read_batches(spark, out)
    assert got.count() == 100 and got.select("id").distinct().count() == 100
    expected = crops.clean_crop_yield(spark.read.parquet(src))
    assert got.drop("created_at").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("created_at")).count() == 0


def test_feed_stream_loads_each_line_once(spark, scratch_dir):
    rows = feed_rows()
    src, out, q, cp = (os.path.join(scratch_dir, p) for p in ("src", "out", "q", "cp"))
    names = ["file_name", "line_no", "line", "received_at"]
    half = len(rows) // 2
    land(pa.Table.from_pylist([dict(zip(names, r)) for r in rows[:half]], schema=FEED_ARROW), src, "a.parquet")
    incremental.start_feed_stream(spark, src, out, q, cp).awaitTermination()
    land(pa.Table.from_pylist([dict(zip(names, r)) for r in rows[half:]], schema=FEED_ARROW), src, "b.parquet")
    land(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=FEED_ARROW), src, "c.parquet")  # everything again
    incremental.start_feed_stream(spark, src, out, q, cp, max_files_per_trigger=1).awaitTermination()
    drop_last_commit(cp)
    incremental.start_feed_stream(spark, src, out, q, cp).awaitTermination()
    got = incremental.read_batches(spark, out)
    batch = crop_feed.feed_load_job(
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp"),
        os.path.join(scratch_dir, "batch_raw"), os.path.join(scratch_dir, "batch_q"),
    )
    fixed = [c for c in crop_feed.LOADED_COLUMNS if c not in ("id", "created_at")]
    assert got.count() == batch.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.select(fixed).exceptAll(batch.select(fixed)).count() == 0
    assert batch.select(fixed).exceptAll(got.select(fixed)).count() == 0
    rejected = incremental.read_batches(spark, q)
    assert rejected.count() == rejected.select("file_name", "line_no").distinct().count()


def test_feed_stream_keeps_the_earliest_delivery(spark, scratch_dir):
    src, out, q, cp = (os.path.join(scratch_dir, p) for p in ("src", "out", "q", "cp"))
    names = ["file_name", "line_no", "line", "received_at"]
    line = "Rice,2000,Rabi,State,1.00,5,100.00,1.00,1.00,%s"
    rows = [("f.csv", 2, line % "9", dt.datetime(2023, 1, 1)), ("f.csv", 2, line % "6", dt.datetime(2021, 1, 1))]
    land(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=FEED_ARROW), src, "a.parquet")
    incremental.start_feed_stream(spark, src, out, q, cp).awaitTermination()
    later = [("f.csv", 2, line % "7", dt.datetime(2024, 1, 1))]
    land(pa.Table.from_pylist([dict(zip(names, r)) for r in later], schema=FEED_ARROW), src, "b.parquet")
    incremental.start_feed_stream(spark, src, out, q, cp).awaitTermination()
    assert [float(r["yield"]) for r in incremental.read_batches(spark, out).collect()] == [6.0]


@pytest.mark.parametrize("parts", [0, 1, 2])
def test_tables_in_folders_stream_like_batches(spark, scratch_dir, parts):
    os.makedirs(os.path.join(scratch_dir, "crop_yield_raw.parquet"))
    os.makedirs(os.path.join(scratch_dir, "crop_feed_lines.parquet"))
    lines = pa.Table.from_pylist([dict(zip(FEED_ARROW.names, r, strict=True)) for r in feed_rows()], schema=FEED_ARROW)
    for part in range(parts):
        land(raw_batch(1 + 20 * part, 20, dt.datetime(2021, 2, 1)), os.path.join(scratch_dir, "crop_yield_raw.parquet"), f"part-{part}.parquet")
        some = lines.slice(part * (len(lines) // parts), len(lines) if part == parts - 1 else len(lines) // parts)
        land(some, os.path.join(scratch_dir, "crop_feed_lines.parquet"), f"part-{part}.parquet")
    cleaned = incremental.crop_clean_incremental(spark, scratch_dir)
    loaded = incremental.crop_feed_incremental_load(spark, scratch_dir)
    if not parts:
        assert cleaned.count() == loaded.count() == 0
        assert {"id", "data_quality_flag", "cleaning_notes", "created_at"} <= set(cleaned.columns) and "crop" in loaded.columns
        return
    batch = crops.crop_clean_table(spark, scratch_dir)
    assert cleaned.drop("created_at").exceptAll(batch.select(cleaned.columns).drop("created_at")).isEmpty()
    assert cleaned.count() == batch.count() == 20 * parts
    assert loaded.count() == crop_feed.crop_feed_load(spark, scratch_dir).count()


def test_tables_in_single_files_stream(spark, sf001):
    assert incremental.crop_clean_incremental(spark, sf001).count() == crops.read_raw(spark, sf001).count()
