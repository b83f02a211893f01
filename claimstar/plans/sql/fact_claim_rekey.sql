-- Without the surrogate keys. An id has at most one closed and one current version, so that flag tells them apart.
SELECT c.claim_id, c.run_date AS load_date,
       m.is_current <> c.member_current AS member_moved, m.effective_start AS member_start,
       m.plan_id, m.state, m.zip_code,
       p.is_current <> c.provider_current AS provider_moved, p.effective_start AS provider_start,
       p.network_status, c.total_paid
FROM {{claims_taken_by_run}} c
JOIN claims sent ON sent.claim_id = c.claim_id
JOIN {{member_versions_by_run}} m
  ON m.member_id = sent.member_id AND sent.service_date BETWEEN m.effective_start AND m.effective_end
JOIN {{provider_versions_by_run}} p
  ON p.provider_id = sent.provider_id AND sent.service_date BETWEEN p.effective_start AND p.effective_end
WHERE c.loads
