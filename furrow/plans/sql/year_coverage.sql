SELECT 'Year Coverage' AS analysis_type,
       crop_year,
       count(*) AS records,
       count(DISTINCT trim(state, ' ')) AS states_covered,
       count(DISTINCT trim(crop, ' ')) AS crops_covered
FROM crop_yield_raw
GROUP BY crop_year
ORDER BY crop_year NULLS FIRST
