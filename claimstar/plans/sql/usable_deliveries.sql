-- One copy of each delivery that has every required value.
SELECT DISTINCT * FROM claim_feed WHERE COLUMNS(* EXCLUDE (claim_type, denial_reason)) IS NOT NULL
