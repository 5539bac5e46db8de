WITH latest AS (
    SELECT id, trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state,
           area, production, annual_rainfall, fertilizer, pesticide, "yield", created_at,
           row(area, production, annual_rainfall, fertilizer, pesticide, "yield") AS figures
    FROM crop_yield_raw r
    QUALIFY row_number() OVER (
        PARTITION BY trim(r.crop, ' '), r.crop_year, trim(r.season, ' '), trim(r.state, ' '), r.created_at ORDER BY r.id DESC
    ) = 1
), compared AS (
    SELECT *, lag(id) OVER w AS id_before, lag(figures) OVER w AS figures_before
    FROM latest
    WINDOW w AS (PARTITION BY crop, crop_year, season, state ORDER BY created_at)
)
SELECT crop, crop_year, season, state, CAST(row_number() OVER w AS INTEGER) AS version, id,
       area, production, annual_rainfall, fertilizer, pesticide, "yield",
       created_at AS valid_from, lead(created_at) OVER w AS valid_to
FROM compared
WHERE id_before IS NULL OR figures IS DISTINCT FROM figures_before
WINDOW w AS (PARTITION BY crop, crop_year, season, state ORDER BY created_at)
