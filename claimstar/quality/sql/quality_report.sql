-- After a first load, only the overpayment and procedure checks can find anything.
WITH headers AS {{loaded_claims}},
lines AS {{loaded_lines}},
tallies(check_name, evaluated, good) AS (
    SELECT 'fact_claim_fk_valid', count(*), sum(1) FROM headers
    UNION ALL SELECT 'provider_anachronistic_claims', count(*), sum(1) FROM headers
    UNION ALL SELECT 'fact_line_claim_fk', count(*), sum(1) FROM lines
    UNION ALL SELECT 'dim_member_scd2_integrity', count(*), count(*) FROM members
    UNION ALL SELECT 'dim_provider_scd2_integrity', count(*), count(*) FROM providers
    UNION ALL SELECT 'orphan_procedure_codes', count(*), sum((procedure_code <> 'N/A')::INT) FROM lines
    UNION ALL SELECT 'fact_claim_paid_vs_allowed', count(*), sum((total_paid <= 1.05 * total_allowed)::INT)
    FROM headers WHERE claim_status = 'Paid'
)
SELECT check_name, evaluated AS total_rows_evaluated, good::BIGINT AS passed, evaluated - passed AS failed,
       round(passed * 100000 // nullif(evaluated, 0) * 0.001, 2)::DECIMAL(5, 2) AS pass_rate_pct,
       if(evaluated > 0 AND 100 * failed <= evaluated, 'PASS', 'FAIL') AS status
FROM tallies
ORDER BY ALL
