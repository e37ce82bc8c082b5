-- Distinct (project, mid) of 2024-03-15 generation-5 check-ins absent from
-- MID history, null equal to null.
SELECT oem, product, region, operator, mid FROM checkin_v5 WHERE pt = '2024-03-15'
EXCEPT
SELECT oem, product, region, operator, mid FROM mid_history
