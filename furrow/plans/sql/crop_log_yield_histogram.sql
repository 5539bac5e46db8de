WITH crop_data AS (
  SELECT id, trim(crop, ' ') AS crop, CAST(crop_year AS DOUBLE) AS crop_year,
         trim(season, ' ') AS season, trim(state, ' ') AS state,
         CAST(area AS DOUBLE) AS area, CAST(production AS DOUBLE) AS production,
         CAST(annual_rainfall AS DOUBLE) AS annual_rainfall, CAST(fertilizer AS DOUBLE) AS fertilizer,
         CAST(pesticide AS DOUBLE) AS pesticide, CAST(yield AS DOUBLE) AS yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
, vals AS (SELECT ln(yield + 1) AS v FROM crop_data WHERE yield > -1)
, r AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM vals),
p AS (SELECT lo, hi, n, (hi - lo) / 49.0 AS w FROM r WHERE n > 0),
guess AS (
  SELECT v, lo, hi, w, least(greatest(CAST(ceil((v - (lo - w / 2)) / w) AS BIGINT), 1), 50) AS g
  FROM vals, p WHERE hi > lo
), binned AS (
  SELECT least(greatest(CASE WHEN v <= (lo - w / 2) + CAST(g - 1 AS DOUBLE) * w THEN g - 1
                             WHEN v > (lo - w / 2) + CAST(g AS DOUBLE) * w THEN g + 1
                             ELSE g END, 1), 50) AS bin
  FROM guess
), counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin,
       (p.lo - p.w / 2) + CAST(s.bin - 1 AS DOUBLE) * p.w AS x_min,
       (p.lo - p.w / 2) + CAST(s.bin AS DOUBLE) * p.w AS x_max,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM p CROSS JOIN range(1, 51) s(bin) LEFT JOIN counts c ON c.bin = s.bin
WHERE p.hi > p.lo
UNION ALL
SELECT 1, lo, hi, n FROM p WHERE hi = lo
