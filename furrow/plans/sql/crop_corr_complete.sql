WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, complete AS (
  SELECT * FROM crop_data
  WHERE crop_year IS NOT NULL AND area IS NOT NULL AND production IS NOT NULL AND annual_rainfall IS NOT NULL
    AND fertilizer IS NOT NULL AND pesticide IS NOT NULL AND yield IS NOT NULL
), long AS (
  SELECT id, 1 AS pos, 'crop_year' AS name, crop_year AS v FROM complete
  UNION ALL SELECT id, 2, 'area', area FROM complete
  UNION ALL SELECT id, 3, 'production', production FROM complete
  UNION ALL SELECT id, 4, 'annual_rainfall', annual_rainfall FROM complete
  UNION ALL SELECT id, 5, 'fertilizer', fertilizer FROM complete
  UNION ALL SELECT id, 6, 'pesticide', pesticide FROM complete
  UNION ALL SELECT id, 7, 'yield', yield FROM complete
), pairs AS (
  SELECT x.name AS col_x, y.name AS col_y, x.pos AS px, y.pos AS py,
         CASE WHEN regr_count(y.v, x.v) >= 2 AND regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
              THEN CASE WHEN x.name = y.name THEN 1.0
                        ELSE regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END END AS r,
         (SELECT count(*) FROM complete) AS n
  FROM long x JOIN long y ON x.id = y.id
  GROUP BY x.name, y.name, x.pos, y.pos
)
SELECT col_x, col_y, r, n FROM pairs
