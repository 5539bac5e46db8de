WITH labels AS (
    SELECT 'unique_crops' AS measure, crop AS label FROM crop_yield_raw WHERE crop IS NOT NULL
    UNION SELECT 'unique_states', state FROM crop_yield_raw WHERE state IS NOT NULL
    UNION SELECT 'unique_seasons', season FROM crop_yield_raw WHERE season IS NOT NULL
    UNION SELECT 'season_groups', trim(season, ' ') FROM crop_yield_raw
), keys AS (
    SELECT trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state FROM crop_yield_raw
), exact_keys AS (
    SELECT count(*) AS n FROM keys GROUP BY crop, crop_year, season, state
), loose_keys AS (
    SELECT count(*) AS n FROM keys
    GROUP BY lower(strip_accents(crop)), crop_year, lower(strip_accents(season)), lower(strip_accents(state))
)
SELECT m.measure,
       (SELECT count(*) FROM labels l WHERE l.measure = m.measure) AS exact_count,
       (SELECT count(*) FROM (SELECT DISTINCT measure, lower(strip_accents(label)) FROM labels) l WHERE l.measure = m.measure) AS source_count
FROM (VALUES ('unique_crops'), ('unique_states'), ('unique_seasons'), ('season_groups')) m(measure)
UNION ALL
SELECT 'duplicate_keys', (SELECT count(*) FROM exact_keys WHERE n > 1), (SELECT count(*) FROM loose_keys WHERE n > 1)
