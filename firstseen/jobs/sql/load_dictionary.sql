-- Carrier lookup: null codes and names dropped, greatest name per code.
SELECT mcc_mac AS lookup_key, max(operator_en) AS lookup_value
FROM carrier_names
WHERE mcc_mac IS NOT NULL AND operator_en IS NOT NULL
GROUP BY mcc_mac
