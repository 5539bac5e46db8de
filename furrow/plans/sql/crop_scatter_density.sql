WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, pairs AS (
  SELECT 'area' AS predictor, area AS x, yield AS y FROM crop_data WHERE area IS NOT NULL AND yield IS NOT NULL
  UNION ALL SELECT 'annual_rainfall', annual_rainfall, yield FROM crop_data WHERE annual_rainfall IS NOT NULL AND yield IS NOT NULL
  UNION ALL SELECT 'fertilizer', fertilizer, yield FROM crop_data WHERE fertilizer IS NOT NULL AND yield IS NOT NULL
), raw_ranges AS (
  SELECT predictor, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pairs GROUP BY predictor
), ranges AS (
  SELECT predictor,
         CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS xlo, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS xhi,
         CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS ylo, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS yhi
  FROM raw_ranges
), guess AS (
  SELECT p.predictor, x, y, xlo, xhi, ylo, yhi,
         least(greatest(CAST(floor((x - xlo) / (xhi - xlo) * 30.0) AS BIGINT), 0), 29) AS gx,
         least(greatest(CAST(floor((y - ylo) / (yhi - ylo) * 30.0) AS BIGINT), 0), 29) AS gy
  FROM pairs p JOIN ranges r ON p.predictor = r.predictor
), edges AS (
  SELECT *,
         CASE WHEN gx >= 30 THEN xhi ELSE xlo + CAST(gx AS DOUBLE) * ((xhi - xlo) / 30.0) END AS ex0,
         CASE WHEN gx + 1 >= 30 THEN xhi ELSE xlo + CAST(gx + 1 AS DOUBLE) * ((xhi - xlo) / 30.0) END AS ex1,
         CASE WHEN gy >= 30 THEN yhi ELSE ylo + CAST(gy AS DOUBLE) * ((yhi - ylo) / 30.0) END AS ey0,
         CASE WHEN gy + 1 >= 30 THEN yhi ELSE ylo + CAST(gy + 1 AS DOUBLE) * ((yhi - ylo) / 30.0) END AS ey1
  FROM guess
)
SELECT predictor,
       CAST(CASE WHEN x < ex0 THEN gx - 1 WHEN x >= ex1 AND gx <> 29 THEN gx + 1 ELSE gx END + 1 AS INTEGER) AS x_bin,
       CAST(CASE WHEN y < ey0 THEN gy - 1 WHEN y >= ey1 AND gy <> 29 THEN gy + 1 ELSE gy END + 1 AS INTEGER) AS y_bin,
       count(*) AS count
FROM edges GROUP BY ALL
