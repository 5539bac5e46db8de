"""Command line: run the crop, feed and menu jobs on a folder of Parquet tables.

    python -m furrow clean   --tables DIR --out DIR   # cleaned crop table, reconciled
    python -m furrow export  --tables DIR --out DIR   # clean and flagged CSV exports
    python -m furrow eda     --tables DIR --out DIR   # reports, chart tables, key findings
    python -m furrow load    --tables DIR --out DIR   # delivered lines -> raw table + quarantine
    python -m furrow menu    --tables DIR --out DIR   # menu nutrition table
    python -m furrow audit   --tables DIR             # print the audit and check queries

The session comes from ``SparkSession.builder.getOrCreate()`` (so
``spark-submit`` settings apply); ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from furrow.plans import crop_eda, crop_feed, crops, menu
from furrow.session import local_session


def _session(local: bool) -> SparkSession:
    return local_session() if local else SparkSession.builder.appName("furrow").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["clean", "export", "eda", "load", "menu", "audit"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder (required for every job but audit)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    if args.job != "audit" and not args.out:
        parser.error("--out is required")
    spark = _session(args.local)
    if args.job == "clean":
        stored = crops.clean_table_job(crops.read_raw(spark, args.tables), os.path.join(args.out, "crop_yield_cleaned"))
        crops.flag_summary(crops.read_raw(spark, args.tables)).show(truncate=False)
        print(f"cleaned rows: {stored.count()}")
    elif args.job == "export":
        crops.crop_export_clean(spark, args.tables, os.path.join(args.out, "clean"))
        crops.crop_export_flagged(spark, args.tables, os.path.join(args.out, "flagged"))
    elif args.job == "eda":
        crop_eda.crop_eda_job(spark, args.tables, args.out).show(truncate=False)
    elif args.job == "load":
        loaded = crop_feed.crop_feed_load(spark, args.tables, args.out)
        print(f"loaded rows: {loaded.count()}")
    elif args.job == "menu":
        menu.menu_nutrition_job(spark, args.tables).write.mode("overwrite").parquet(os.path.join(args.out, "menu_nutrition"))
    else:
        raw = crops.read_raw(spark, args.tables)
        for q in (crops.quality_overview, crops.season_length_audit, crops.yield_distribution, crops.iqr_bounds_report,
                  crops.zero_yield_sample, crops.consistency_checks, crops.year_coverage):
            q(raw).show(truncate=False)


if __name__ == "__main__":
    main()
