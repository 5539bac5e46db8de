SELECT 'Data Quality Overview' AS analysis_type,
       count(*) AS total_records,
       count(DISTINCT crop) AS unique_crops,
       count(DISTINCT state) AS unique_states,
       count(DISTINCT season) AS unique_seasons,
       min(crop_year) AS earliest_year,
       max(crop_year) AS latest_year
FROM crop_yield_raw
