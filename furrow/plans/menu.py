"""Menu nutrition analysis.

The menu table has one row per menu line as delivered (``row_no`` gives the
delivered order): a category, an item, a serving size and fourteen numeric
nutrition facts.  The queries profile the table, derive protein density and
the fat-to-protein ratio, rank items, score outliers and build the tables
behind the notebook's charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import signed_ratio
from furrow.operators import charts, outliers, profile, stats, summarize
from furrow.operators.clean import columns_of_kind, header_mapping, normalize_headers
from furrow.session import run_dir
from furrow.sources.tables import read_table

MENU_TABLE = "menu_items"
ORDER = "row_no"
NUTRIENTS = ["calories", "total_fat", "protein", "carbohydrates", "sodium", "sugars"]
TEXT_COLUMNS = ["category", "item", "serving_size"]
PAIR_COLUMNS = ["calories", "protein", "total_fat", "carbohydrates"]
RATIOS = ["protein_per_100cal", "fat_protein_ratio"]


def read_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MENU_TABLE)


def numeric_columns(menu: DataFrame) -> list[str]:
    """Every numeric column except the order column, in table order."""
    return columns_of_kind(menu, "numeric", exclude=[ORDER])


def nutrient_ratios(menu: DataFrame, on_zero: str = "inf") -> DataFrame:
    """Add ``protein_per_100cal = protein / calories * 100`` and ``fat_protein_ratio = total_fat / protein``."""
    return menu.withColumns(
        {
            "protein_per_100cal": signed_ratio("protein", "calories", 100.0, on_zero),
            "fat_protein_ratio": signed_ratio("total_fat", "protein", None, on_zero),
        }
    )


def normalized_headers(menu: DataFrame) -> DataFrame:
    """Each column's position, stored name and normalised snake-case name; fails on a collision."""
    rows = header_mapping(menu.columns)
    return menu.sparkSession.createDataFrame(rows, "position int, original string, normalised string")


def select_numeric(menu: DataFrame) -> DataFrame:
    return menu.select(ORDER, *numeric_columns(menu))


def describe_numeric(menu: DataFrame) -> DataFrame:
    return profile.describe_numeric(menu, numeric_columns(menu))


def describe_strings(menu: DataFrame) -> DataFrame:
    return profile.describe_strings(menu, TEXT_COLUMNS, ORDER)


def head_rows(menu: DataFrame, n: int = 5) -> DataFrame:
    return profile.head_rows(menu, [F.col(ORDER)], n)


def category_means(menu: DataFrame) -> DataFrame:
    return summarize.group_means(menu, "category", numeric_columns(menu)).orderBy("category")


def category_sugar_ranked(menu: DataFrame) -> DataFrame:
    """Mean sugars per category, lowest first; the rank is numbered without a single-task window."""
    return summarize.group_mean_ranked(menu, "category", "sugars", "avg_sugars")


def _ranked_top(top: DataFrame, order) -> DataFrame:
    # ``top`` is the result of a limit: ranking it is bounded by k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_protein_density(menu: DataFrame, n: int = 5) -> DataFrame:
    r = nutrient_ratios(menu).select(ORDER, "item", "protein_per_100cal")
    top = summarize.nlargest(r, "protein_per_100cal", ORDER, n)
    order = [F.col("protein_per_100cal").desc(), F.col(ORDER)]
    return _ranked_top(top, order).select("rank", ORDER, "item", "protein_per_100cal").orderBy("rank")


def lowest_sodium(menu: DataFrame, n: int = 5) -> DataFrame:
    top = summarize.nsmallest(menu.select(ORDER, "item", "sodium"), "sodium", ORDER, n)
    order = [F.col("sodium").asc(), F.col(ORDER)]
    return _ranked_top(top, order).select("rank", ORDER, "item", "sodium").orderBy("rank")


def zscores(menu: DataFrame) -> DataFrame:
    z = outliers.zscores(menu.select(ORDER, *NUTRIENTS), NUTRIENTS)
    return z.select(ORDER, *[f"z_{c}" for c in NUTRIENTS])


def zscore_outliers(menu: DataFrame, threshold: float = 3.0) -> DataFrame:
    z = outliers.zscores(menu.select(ORDER, "item", *NUTRIENTS), NUTRIENTS)
    return z.where(outliers.any_beyond([f"z_{c}" for c in NUTRIENTS], threshold)).select(ORDER, "item", *NUTRIENTS)


def corr_pairwise(menu: DataFrame) -> DataFrame:
    cols = numeric_columns(menu) + RATIOS
    return stats.correlation_matrix(nutrient_ratios(menu), cols, complete=False).select("col_x", "col_y", "n", "r")


def histograms(menu: DataFrame, bins: int = 30) -> DataFrame:
    return charts.histogram(menu, numeric_columns(menu), bins)


def box_stats(menu: DataFrame) -> DataFrame:
    return charts.box_stats(menu, NUTRIENTS)


def box_fliers(menu: DataFrame) -> DataFrame:
    return charts.box_fliers(menu, NUTRIENTS, keep=[ORDER])


def calories_fat_density(menu: DataFrame, bins: int = 30) -> DataFrame:
    return charts.scatter_density(menu, "calories", ["total_fat"], bins).select("x_bin", "y_bin", "count")


def pair_grid(menu: DataFrame, bins: int = 30) -> DataFrame:
    return charts.pair_grid(menu, PAIR_COLUMNS, bins)


def nutrition_job(menu: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Normalise headers, add the two ratios, mark repeated rows and z-score outliers.

    One row per menu row with every column kept.  ``is_duplicate`` is true
    when an earlier row (smaller ``row_no``) equals this one in every other
    column; ``is_zscore_outlier`` when any of the six nutrients is more than
    ``threshold`` population deviations from its mean.
    """
    m = normalize_headers(menu)
    base = nutrient_ratios(m)
    marked = profile.mark_duplicates(base, ORDER, [c for c in m.columns if c != ORDER])
    scored = outliers.zscores(marked, NUTRIENTS, prefix="_z_", source=base)
    flag = outliers.any_beyond([f"_z_{c}" for c in NUTRIENTS], threshold)
    return scored.withColumn("is_zscore_outlier", flag).select(
        *m.columns, *RATIOS, "is_duplicate", "is_zscore_outlier"
    )


# (spark, tables_dir) entry points


def menu_normalize_headers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the menu with normalised column names; returns which name became which."""
    menu = read_menu(spark, tables_dir)
    mapping = normalized_headers(menu)
    normalize_headers(menu).write.parquet(out_dir or run_dir(spark, "menu_normalized"))
    return mapping


def menu_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shape(read_menu(spark, tables_dir))


def menu_schema_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_info(read_menu(spark, tables_dir))


def menu_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_counts(read_menu(spark, tables_dir), order="position")


def menu_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_numeric(read_menu(spark, tables_dir))


def menu_describe_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_strings(read_menu(spark, tables_dir))


def menu_select_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_numeric(read_menu(spark, tables_dir))


def menu_head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return head_rows(read_menu(spark, tables_dir))


def menu_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_means(read_menu(spark, tables_dir))


def menu_category_sugar_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sugar_ranked(read_menu(spark, tables_dir))


def menu_top_protein_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_protein_density(read_menu(spark, tables_dir))


def menu_lowest_sodium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowest_sodium(read_menu(spark, tables_dir))


def menu_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscores(read_menu(spark, tables_dir))


def menu_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscore_outliers(read_menu(spark, tables_dir))


def menu_corr_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_pairwise(read_menu(spark, tables_dir))


def menu_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histograms(read_menu(spark, tables_dir))


def menu_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(read_menu(spark, tables_dir))


def menu_box_fliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_fliers(read_menu(spark, tables_dir))


def menu_calories_fat_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calories_fat_density(read_menu(spark, tables_dir))


def menu_pair_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_grid(read_menu(spark, tables_dir))


def menu_nutrition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nutrition_job(read_menu(spark, tables_dir))


def category_box_stats(menu_df: DataFrame, value: str = "calories") -> DataFrame:
    """Box-plot statistics of ``value`` per non-null menu category (grouped fences, distributed quartiles)."""
    src = menu_df.where(F.col("category").isNotNull())
    return charts.box_stats(src, [value], by=["category"]).drop("column").orderBy("category")


def menu_category_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_box_stats(read_menu(spark, tables_dir))
