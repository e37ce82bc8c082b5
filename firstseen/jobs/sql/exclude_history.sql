-- 2024-03-15 generation-5 check-ins whose (project, mid) is not in MID history
-- before that day; a null part never matches.
SELECT v.* FROM checkin_v5 v
WHERE v.pt = '2024-03-15'
  AND NOT EXISTS (
    SELECT 1 FROM mid_history h
    WHERE h.pt < '2024-03-15' AND h.oem = v.oem AND h.product = v.product
      AND h.region = v.region AND h.operator = v.operator AND h.mid = v.mid)
