WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, fences AS (
  SELECT quantile_cont(yield, 0.25) - 1.5 * (quantile_cont(yield, 0.75) - quantile_cont(yield, 0.25)) AS lo,
         quantile_cont(yield, 0.75) + 1.5 * (quantile_cont(yield, 0.75) - quantile_cont(yield, 0.25)) AS hi
  FROM crop_data
), flagged AS (
  SELECT id, yield, yield < lo OR yield > hi AS is_outlier FROM crop_data, fences
)
SELECT id, yield, is_outlier FROM flagged
