WITH q AS (
  SELECT quantile_cont(CAST(yield AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(yield AS DOUBLE), 0.75) AS q3
  FROM crop_yield_raw
  WHERE yield > 0
), b AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q
)
SELECT 'Outlier Analysis' AS analysis_type,
       lower_bound,
       upper_bound,
       (SELECT CAST(count(*) AS BIGINT)
        FROM crop_yield_raw r, b AS f
        WHERE CAST(r.yield AS DOUBLE) < f.lower_bound OR CAST(r.yield AS DOUBLE) > f.upper_bound) AS outlier_count
FROM b
