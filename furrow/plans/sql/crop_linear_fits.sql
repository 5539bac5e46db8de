WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, long AS (
  SELECT 1 AS pos, 'area' AS predictor, area AS x, yield AS y FROM crop_data
  UNION ALL SELECT 2, 'annual_rainfall', annual_rainfall, yield FROM crop_data
  UNION ALL SELECT 3, 'fertilizer', fertilizer, yield FROM crop_data
)
SELECT predictor, regr_count(y, x) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
            THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept
FROM long GROUP BY pos, predictor ORDER BY pos
