WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, vals AS (SELECT id, season, yield AS v FROM crop_data WHERE yield IS NOT NULL),
q AS (
  SELECT season, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY season
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT vals.id, vals.season, vals.v AS yield
FROM vals JOIN f ON vals.season IS NOT DISTINCT FROM f.season
WHERE vals.v < f.lo OR vals.v > f.hi
