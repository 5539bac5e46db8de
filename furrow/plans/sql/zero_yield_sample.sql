SELECT 'Zero Yield Analysis' AS analysis_type,
       id, crop, state, season, crop_year, area, production, annual_rainfall, fertilizer, pesticide
FROM crop_yield_raw
WHERE yield = 0
ORDER BY crop_year DESC NULLS LAST, state ASC NULLS FIRST, crop ASC NULLS FIRST, id
LIMIT 20
