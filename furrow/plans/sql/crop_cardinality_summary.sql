WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)

SELECT count(DISTINCT crop) + max(CASE WHEN crop IS NULL THEN 1 ELSE 0 END) AS unique_crops,
       count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS unique_states,
       count(DISTINCT season) + max(CASE WHEN season IS NULL THEN 1 ELSE 0 END) AS unique_seasons,
       CAST(min(crop_year) AS INTEGER) AS first_year, CAST(max(crop_year) AS INTEGER) AS last_year,
       CASE WHEN min(crop_year) IS NOT NULL
            THEN CAST(CAST(min(crop_year) AS INTEGER) AS VARCHAR) || ' to ' || CAST(CAST(max(crop_year) AS INTEGER) AS VARCHAR) END AS year_range
FROM crop_data
