-- Flags as labels: 0 is FALSE, anything else (null included) TRUE.
SELECT DISTINCT id,
    CASE WHEN is_push = 0 THEN 'FALSE' ELSE 'TRUE' END AS is_push_label,
    CASE WHEN istest_device = 0 THEN 'FALSE' ELSE 'TRUE' END AS istest_label
FROM checkin_v5
