-- Distinct projects with their code; a null part is written `null`.
SELECT oem, product, region, operator,
    coalesce(oem, 'null') || '_' || coalesce(product, 'null') || '_'
        || coalesce(region, 'null') || '_' || coalesce(operator, 'null') AS project_code
FROM (SELECT DISTINCT oem, product, region, operator FROM checkin_v5)
