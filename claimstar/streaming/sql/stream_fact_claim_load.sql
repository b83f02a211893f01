SELECT claim_id, if(error_type IS NULL, 'fact_claim', 'dlq_claim_load') AS table_name, error_type,
       strftime(service_date, '%Y%m%d')::INT AS date_key, total_paid
FROM {{classified_claims}}
