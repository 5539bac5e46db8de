WITH crop_data AS (
  SELECT CAST(area AS DOUBLE) AS area, CAST(annual_rainfall AS DOUBLE) AS annual_rainfall,
         CAST(fertilizer AS DOUBLE) AS fertilizer, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
), long AS (
  SELECT 'area' AS predictor, area AS x, yield AS y FROM crop_data WHERE area IS NOT NULL AND yield IS NOT NULL
  UNION ALL SELECT 'annual_rainfall', annual_rainfall, yield FROM crop_data WHERE annual_rainfall IS NOT NULL AND yield IS NOT NULL
  UNION ALL SELECT 'fertilizer', fertilizer, yield FROM crop_data WHERE fertilizer IS NOT NULL AND yield IS NOT NULL
), m AS (
  SELECT predictor, count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy, min(x) AS lo, max(x) AS hi
  FROM long GROUP BY predictor
), t_table AS (
  -- Upper 2.5% points of Student's t distribution for 1..30 degrees of freedom.
  SELECT * FROM (VALUES
    (1, 12.706204736174698), (2, 4.302652729749464), (3, 3.182446305284263), (4, 2.7764451051977934),
    (5, 2.570581835636314), (6, 2.4469118511449692), (7, 2.3646242515927844), (8, 2.306004135204168),
    (9, 2.2621571628540993), (10, 2.2281388519649385), (11, 2.200985160082949), (12, 2.1788128296634177),
    (13, 2.1603686564610127), (14, 2.1447866879169273), (15, 2.131449545559323), (16, 2.1199052992212173),
    (17, 2.1098155778333156), (18, 2.10092204024096), (19, 2.0930240544083096), (20, 2.0859634472658364),
    (21, 2.079613844727662), (22, 2.0738730679040147), (23, 2.068657610419041), (24, 2.0638985616280205),
    (25, 2.059538552753294), (26, 2.055529438642871), (27, 2.0518305164802833), (28, 2.048407141795244),
    (29, 2.045229642132703), (30, 2.0422724563012373)) v(dof, t)
), z AS (SELECT CAST(1.959963984540054 AS DOUBLE) AS x), g AS (
  SELECT x, (x ^ 3 + x) / 4 AS g1, (5 * x ^ 5 + 16 * x ^ 3 + 3 * x) / 96 AS g2,
         (3 * x ^ 7 + 19 * x ^ 5 + 17 * x ^ 3 - 15 * x) / 384 AS g3,
         (79 * x ^ 9 + 776 * x ^ 7 + 1482 * x ^ 5 - 1920 * x ^ 3 - 945 * x) / 92160 AS g4
  FROM z
), fitted AS (
  SELECT m.*,
         CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
         CASE WHEN n - 2 BETWEEN 1 AND 30 THEN (SELECT t FROM t_table WHERE dof = n - 2)
              WHEN n - 2 > 30 THEN g.x + g.g1 / (n - 2) + g.g2 / (n - 2) ^ 2 + g.g3 / (n - 2) ^ 3 + g.g4 / (n - 2) ^ 4 END AS t
  FROM m, g
), grid AS (
  SELECT f.*, CAST(p.point AS INTEGER) AS point, lo + CAST(p.point AS DOUBLE) * ((hi - lo) / 79.0) AS gx
  FROM fitted f CROSS JOIN range(0, 80) p(point)
), band AS (
  SELECT *, my - slope * mx AS intercept,
         CASE WHEN n >= 3 AND sxx > 0
              THEN t * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0.0)) * sqrt(1.0 / n + (gx - mx) ^ 2 / sxx) END AS half
  FROM grid
)
SELECT predictor, point, gx AS x, intercept + slope * gx AS fit,
       intercept + slope * gx - half AS lower, intercept + slope * gx + half AS upper
FROM band
