-- IMEI history compacted per device key (nulls equal).
SELECT oem, product, region, operator, imei2, min(pt) AS first_pt, max(pt) AS last_pt,
    CAST(count(*) AS BIGINT) AS history_rows
FROM imei_history GROUP BY ALL
