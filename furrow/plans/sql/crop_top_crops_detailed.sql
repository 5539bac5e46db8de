WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)

SELECT crop, count(*) AS count, avg(yield) AS avg_yield,
       coalesce(sum(production), 0.0) AS total_production, coalesce(sum(area), 0.0) AS total_area,
       avg(annual_rainfall) AS avg_rainfall
FROM crop_data GROUP BY crop HAVING count(*) >= 50
ORDER BY avg_yield DESC NULLS LAST, crop ASC NULLS LAST LIMIT 10
