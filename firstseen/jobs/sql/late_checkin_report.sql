-- Check-ins whose own UTC check date lies 1 or more days before the day they
-- were delivered under.
WITH t AS (
    SELECT 'checkin_legacy' AS table_name, pt, TRY_CAST(last_checktime AS DOUBLE) AS s FROM checkin_legacy
    UNION ALL SELECT 'checkin_v5', pt, TRY_CAST(last_checktime AS DOUBLE) FROM checkin_v5
    UNION ALL SELECT 'checkin_open', pt, TRY_CAST(last_checktime AS DOUBLE) FROM checkin_open
),
d AS (
    SELECT table_name, pt,
        CAST(date_diff('day', DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER), CAST(pt AS DATE)) AS INTEGER) AS days_late
    FROM t WHERE s IS NOT NULL
)
SELECT table_name, pt, days_late, CAST(count(*) AS BIGINT) AS rows FROM d WHERE days_late >= 1 GROUP BY ALL
