-- Stored rows, distinct whole rows (nulls equal) and repeats per table and day.
SELECT 'checkin_legacy' AS table_name, pt, CAST(count(*) AS BIGINT) AS rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_legacy d WHERE d.pt = l.pt)) AS BIGINT) AS distinct_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_legacy d WHERE d.pt = l.pt)) AS BIGINT) AS repeated
FROM checkin_legacy l GROUP BY pt
UNION ALL
SELECT 'checkin_v5', pt, CAST(count(*) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_v5 d WHERE d.pt = l.pt)) AS BIGINT),
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_v5 d WHERE d.pt = l.pt)) AS BIGINT)
FROM checkin_v5 l GROUP BY pt
UNION ALL
SELECT 'checkin_open', pt, CAST(count(*) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_open d WHERE d.pt = l.pt)) AS BIGINT),
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin_open d WHERE d.pt = l.pt)) AS BIGINT)
FROM checkin_open l GROUP BY pt
