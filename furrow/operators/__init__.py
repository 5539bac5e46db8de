"""Generic DataFrame operators: profiling, cleaning, summaries, outliers, statistics, chart tables."""
