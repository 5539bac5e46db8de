WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT crop, crop_year, season, state, area, production,
                                                           annual_rainfall, fertilizer, pesticide, yield
                                           FROM crop_data)) AS BIGINT) AS duplicate_count
FROM crop_data
