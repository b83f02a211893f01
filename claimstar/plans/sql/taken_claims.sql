-- The claims that a first load looks at.
SELECT * FROM {{classified_claims}} WHERE processed_date > DATE '1970-01-01'
