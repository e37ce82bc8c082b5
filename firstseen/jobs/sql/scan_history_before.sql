-- IMEI history strictly before 2024-02-15.
SELECT * FROM imei_history WHERE pt < '2024-02-15'
