SELECT
    CASE WHEN GROUPING(crop_year, season, state, crop) = 15 THEN 'total'
         ELSE concat_ws('+', CASE WHEN GROUPING(crop_year) = 0 THEN 'crop_year' END,
                             CASE WHEN GROUPING(season) = 0 THEN 'season' END,
                             CASE WHEN GROUPING(state) = 0 THEN 'state' END,
                             CASE WHEN GROUPING(crop) = 0 THEN 'crop' END)
    END AS level,
    crop_year, season, state, crop,
    COUNT(*) AS records,
    CAST(SUM(area) AS DECIMAL(25, 2)) AS total_area,
    CAST(SUM(production) AS BIGINT) AS total_production,
    CAST(SUM(yield) AS DOUBLE) / NULLIF(COUNT(yield), 0) AS avg_yield
FROM (
    SELECT crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state, trim(crop, ' ') AS crop, area, production, yield
    FROM crop_yield_raw
    WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
GROUP BY CUBE (crop_year, season, state, crop)
