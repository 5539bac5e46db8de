SELECT 'Duplicate Check' AS analysis_type,
       trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state,
       count(*) AS duplicate_count
FROM crop_yield_raw
GROUP BY trim(crop, ' '), crop_year, trim(season, ' '), trim(state, ' ')
HAVING count(*) > 1
ORDER BY duplicate_count DESC
