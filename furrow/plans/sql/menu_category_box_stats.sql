WITH vals AS (
  SELECT category, CAST(calories AS DOUBLE) AS v FROM menu_items WHERE category IS NOT NULL AND calories IS NOT NULL
), q AS (
  SELECT category, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY category
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, f.n, f.q1, f.median, f.q3,
       least(min(v) FILTER (WHERE v >= f.lo), f.q1) AS lower_whisker,
       greatest(max(v) FILTER (WHERE v <= f.hi), f.q3) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < f.lo OR v > f.hi) AS BIGINT) AS flier_count
FROM vals JOIN f ON vals.category = f.category
GROUP BY f.category, f.n, f.q1, f.median, f.q3
ORDER BY f.category
