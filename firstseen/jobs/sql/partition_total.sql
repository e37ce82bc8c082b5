-- Baseline IMEI total per day.
SELECT pt, CAST(sum(imei_sum) AS BIGINT) AS imei_total FROM baseline_summary GROUP BY pt
