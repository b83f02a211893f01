-- The claims that a first load stores as facts.
SELECT * FROM {{taken_claims}} WHERE error_type IS NULL
