SELECT 'Season Name Issues' AS analysis_type,
       season,
       CAST(strlen(season) AS INTEGER) AS length,
       count(*) AS frequency
FROM crop_yield_raw
GROUP BY season
ORDER BY season NULLS FIRST
