"""furrow: Spark-native cleaning and exploratory analysis of tabular data.

The package turns the usual notebook steps of a data-quality review (load,
profile, clean, flag, summarise, rank, correlate, chart) into composable
``DataFrame -> DataFrame`` operators that run on a Spark cluster.

Sub-packages:

* ``furrow.functions`` -- column expressions and distributed building blocks
  (exact quantiles, sequence numbers, Student-t quantiles).
* ``furrow.operators`` -- generic profiling, cleaning, summary, outlier,
  correlation and chart-table operators.
* ``furrow.sources`` -- CSV and Parquet readers and writers, delivered-line
  parsing.
* ``furrow.plans`` -- ready-made crop-yield and menu-nutrition analyses.
* ``furrow.streaming`` -- the cleaning and loading jobs as restartable
  Structured Streaming queries.
"""

__version__ = "0.1.0"
