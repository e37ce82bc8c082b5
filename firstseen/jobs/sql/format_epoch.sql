-- Check time rounded to the nearest 32-bit float, cut to whole seconds and
-- written as UTC date-time text.
SELECT DISTINCT id,
    strftime(make_timestamp(CAST(floor(CAST(CAST(last_checktime AS FLOAT) AS DOUBLE)) AS BIGINT) * 1000000),
             '%Y-%m-%d %H:%M:%S') AS checked_at
FROM checkin_v5
