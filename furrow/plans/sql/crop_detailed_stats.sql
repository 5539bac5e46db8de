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
  SELECT 1 AS pos, 'crop_year' AS variable, crop_year AS v FROM crop_data
  UNION ALL SELECT 2, 'area', area FROM crop_data
  UNION ALL SELECT 3, 'production', production FROM crop_data
  UNION ALL SELECT 4, 'annual_rainfall', annual_rainfall FROM crop_data
  UNION ALL SELECT 5, 'fertilizer', fertilizer FROM crop_data
  UNION ALL SELECT 6, 'pesticide', pesticide FROM crop_data
  UNION ALL SELECT 7, 'yield', yield FROM crop_data
)
SELECT variable, round_even(avg(v), 2) AS mean, round_even(quantile_cont(v, 0.5), 2) AS median,
       round_even(stddev_samp(v), 2) AS sd, round_even(min(v), 2) AS min, round_even(max(v), 2) AS max,
       round_even(quantile_cont(v, 0.25), 2) AS q25, round_even(quantile_cont(v, 0.75), 2) AS q75
FROM long GROUP BY pos, variable ORDER BY pos
