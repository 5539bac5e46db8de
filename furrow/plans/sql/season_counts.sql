SELECT 'Season Standardization' AS analysis_type, trim(season, ' ') AS season, count(*) AS frequency
FROM crop_yield_raw
GROUP BY trim(season, ' ')
ORDER BY season NULLS FIRST
