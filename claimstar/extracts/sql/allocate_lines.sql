SELECT claim_id, unnest(generate_series(1, line_count))::SMALLINT AS line_number, service_date,
       round((total_billed * 1000)::BIGINT // line_count * 0.001, 2)::DECIMAL(12, 2) AS billed_amount,
       round((total_allowed * 1000)::BIGINT // line_count * 0.001, 2)::DECIMAL(12, 2) AS allowed_amount,
       round((total_paid * 1000)::BIGINT // line_count * 0.001, 2)::DECIMAL(12, 2) AS paid_amount,
       round((member_liability * 1000)::BIGINT // line_count * 0.001, 2)::DECIMAL(12, 2) AS member_amount
FROM claims
WHERE line_count > 0
