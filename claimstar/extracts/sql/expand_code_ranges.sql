WITH split AS (
    SELECT rtrim(procedure_code, '0123456789') AS prefix, substring(procedure_code, length(prefix) + 1) AS digits
    FROM procedure_codes
),
expanded AS (
    SELECT prefix, width, unnest(generate_series(low, high))::INT AS number
    FROM (
        SELECT prefix, length(digits)::INT AS width, min(digits::INT) AS low, max(digits::INT) AS high
        FROM split WHERE length(digits) BETWEEN 1 AND 5 GROUP BY ALL
    )
)
SELECT prefix || lpad(number::VARCHAR, width, '0') AS code, prefix, number,
       code IN (SELECT procedure_code FROM procedure_codes) AS is_listed
FROM expanded
