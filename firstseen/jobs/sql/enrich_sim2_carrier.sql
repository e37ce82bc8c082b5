-- 2024-03-15 generation-5 check-ins left-joined to every carrier row on the
-- SIM-2 network code.
SELECT v.id, v.secondOperator, c.operator_en AS sim2_carrier
FROM checkin_v5 v LEFT JOIN carrier_names c ON c.mcc_mac = v.secondOperator
WHERE v.pt = '2024-03-15'
