WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, counts AS (
  SELECT 1 AS pos, 'crop' AS Variable, count(*) FILTER (WHERE crop IS NULL) AS Missing_Count FROM crop_data
  UNION ALL SELECT 2, 'crop_year', count(*) FILTER (WHERE crop_year IS NULL) FROM crop_data
  UNION ALL SELECT 3, 'season', count(*) FILTER (WHERE season IS NULL) FROM crop_data
  UNION ALL SELECT 4, 'state', count(*) FILTER (WHERE state IS NULL) FROM crop_data
  UNION ALL SELECT 5, 'area', count(*) FILTER (WHERE area IS NULL) FROM crop_data
  UNION ALL SELECT 6, 'production', count(*) FILTER (WHERE production IS NULL) FROM crop_data
  UNION ALL SELECT 7, 'annual_rainfall', count(*) FILTER (WHERE annual_rainfall IS NULL) FROM crop_data
  UNION ALL SELECT 8, 'fertilizer', count(*) FILTER (WHERE fertilizer IS NULL) FROM crop_data
  UNION ALL SELECT 9, 'pesticide', count(*) FILTER (WHERE pesticide IS NULL) FROM crop_data
  UNION ALL SELECT 10, 'yield', count(*) FILTER (WHERE yield IS NULL) FROM crop_data
)
SELECT Variable, CAST(Missing_Count AS BIGINT) AS Missing_Count FROM counts ORDER BY Missing_Count DESC, pos
