-- Without the surrogate keys.
SELECT claim_id, line_number AS claim_line_number, strftime(service_date, '%Y%m%d')::INT AS date_key,
       procedure_code, diagnosis_code, service_date, place_of_service, coalesce(units, 1.00) AS units,
       billed_amount, allowed_amount, paid_amount, coalesce(member_amount, 0.00) AS member_amount,
       TIMESTAMP '2026-07-06' AS etl_loaded_at
FROM {{loaded_lines}}
