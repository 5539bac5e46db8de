"""Ready-made analyses: crop-yield cleaning and exploration, menu nutrition, crop feed loading.

Each query has a pure ``DataFrame -> DataFrame`` form and a ``(spark,
tables_dir)`` form that reads the Parquet tables from ``tables_dir``.
"""
