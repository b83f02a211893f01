-- Without the keys themselves.
SELECT claim_id, line_number, if(year(service_date) < 2026, 1, 2) AS batch FROM claim_lines
