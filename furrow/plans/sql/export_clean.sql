SELECT trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state,
       area, production, annual_rainfall, fertilizer, pesticide, yield
FROM crop_yield_raw
WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
ORDER BY crop_year NULLS FIRST, state NULLS FIRST, crop NULLS FIRST, id
