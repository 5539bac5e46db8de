"""Reference SQL for the queries, runnable in DuckDB over the same Parquet tables.

Each file in ``sql/`` states, in plain SQL over the tables registered as
views under their names, what one query returns.  The test suite runs each
one against the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Query name -> reference SQL file (without ``.sql``).
QUERY_SQL = {
    "crop_quality_overview": "quality_overview",
    "crop_season_length_audit": "season_length_audit",
    "crop_yield_distribution": "yield_distribution",
    "crop_iqr_bounds_report": "iqr_bounds_report",
    "crop_zero_yield_sample": "zero_yield_sample",
    "crop_flag_summary": "flag_summary",
    "crop_clean_statistics": "clean_statistics",
    "crop_season_counts": "season_counts",
    "crop_top_crops_clean": "top_crops_clean",
    "crop_state_productivity": "state_productivity",
    "crop_export_clean": "export_clean",
    "crop_export_flagged": "export_flagged",
    "crop_duplicate_keys": "duplicate_keys",
    "crop_consistency_checks": "consistency_checks",
    "crop_year_coverage": "year_coverage",
    "crop_trim_effect": "trim_effect",
    "crop_clean_reconcile": "clean_reconcile",
    "crop_shape": "crop_data_shape",
    "crop_head_rows": "crop_data_head",
    "crop_tail_rows": "crop_data_tail",
    "crop_missing_counts": "crop_data_missing",
    "crop_count_duplicates": "crop_data_duplicates",
    "crop_iqr_flag": "crop_iqr_flag",
    "crop_iqr_outlier_rate": "crop_iqr_outlier_rate",
    "crop_iqr_outlier_summary": "crop_iqr_outlier_summary",
    "crop_corr_complete": "crop_corr_complete",
    "crop_target_correlations": "crop_target_correlations",
    "crop_linear_fits": "crop_linear_fits",
    "crop_yield_histogram": "crop_yield_histogram",
    "crop_log_yield_histogram": "crop_log_yield_histogram",
    "crop_box_stats_by_season": "crop_box_stats_by_season",
    "crop_box_fliers": "crop_box_fliers",
    "crop_scatter_density": "crop_scatter_density",
    "crop_six_number_summary": "crop_six_number_summary",
    "crop_detailed_stats": "crop_detailed_stats",
    "crop_cardinality_summary": "crop_cardinality_summary",
    "crop_yearly_trend": "crop_yearly_trend",
    "crop_state_yearly_trend": "crop_state_yearly_trend",
    "crop_seasonal_summary": "crop_seasonal_summary",
    "crop_top_crops_by_yield": "crop_top_crops_by_yield",
    "crop_top_states_by_yield": "crop_top_states_by_yield",
    "crop_top_states_detailed": "crop_top_states_detailed",
    "crop_top_crops_detailed": "crop_top_crops_detailed",
    "crop_dashboard_cube": "dashboard_cube",
    "crop_return_history": "return_history",
    "crop_label_comparison": "label_comparison",
    "crop_flagged_resolution": "flagged_resolution",
    "menu_shape": "menu_shape",
    "menu_missing_counts": "menu_missing_counts",
    "menu_describe_numeric": "menu_describe_numeric",
    "menu_describe_strings": "menu_describe_strings",
    "menu_select_numeric": "menu_select_numeric",
    "menu_head_rows": "menu_head_rows",
    "menu_category_means": "menu_category_means",
    "menu_category_sugar_ranked": "menu_category_sugar_ranked",
    "menu_top_protein_density": "menu_top_protein_density",
    "menu_lowest_sodium": "menu_lowest_sodium",
    "menu_zscores": "menu_zscores",
    "menu_zscore_outliers": "menu_zscore_outliers",
    "menu_histograms": "menu_histograms",
    "menu_box_stats": "menu_box_stats",
    "menu_box_fliers": "menu_box_fliers",
    "menu_calories_fat_density": "menu_calories_fat_density",
    "menu_corr_pairwise": "menu_corr_pairwise",
    "crop_yield_recompute_check": "yield_recompute_check",
    "crop_flag_summary_by_crop": "flag_summary_by_crop",
    "menu_category_box_stats": "menu_category_box_stats",
    "crop_feed_quarantine": "feed_quarantine",
    "crop_feed_delivery_summary": "feed_delivery_summary",
    "crop_linear_fit_band": "crop_linear_fit_band",
    "menu_pair_grid": "menu_pair_grid",
    "menu_nutrition_job": "menu_nutrition_job",
    "menu_schema_info": "menu_schema_info",
    "menu_normalize_headers": "menu_normalize_headers",
}


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    return {query: load(name) for query, name in QUERY_SQL.items()}
