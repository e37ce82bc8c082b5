-- The present generation-4 feeds of 2024-03-15 (an absent feed adds nothing).
SELECT * FROM checkin_legacy
WHERE pt = '2024-03-15'
  AND feed IN ('v4device', 'oldv4device', 'v4deviceInfo_pad', 'v4deviceInfoother', 'v4deviceInfo_car')
