SELECT 'top_providers_yoy' AS output_name, count(*) AS row_count FROM {{top_providers_yoy}}
UNION ALL SELECT 'diagnosis_category_spend', count(*) FROM {{diagnosis_category_spend}}
UNION ALL SELECT 'member_utilization_by_plan', count(*) FROM {{member_utilization_by_plan}}
UNION ALL SELECT 'denials_by_specialty', count(*) FROM {{denials_by_specialty}}
UNION ALL SELECT 'network_cost_comparison', count(*) FROM {{network_cost_comparison}}
UNION ALL SELECT 'monthly_volume_moving_avg', count(*) FROM {{monthly_volume_moving_avg}}
UNION ALL SELECT 'member_cohort_first_year', count(*) FROM {{member_cohort_first_year}}
UNION ALL SELECT 'provider_ytd_cumulative', count(*) FROM {{provider_ytd_cumulative}}
UNION ALL SELECT 'quality_report', count(*) FROM {{quality_report}}
UNION ALL SELECT 'mv_monthly_claims_summary', count(*) FROM {{monthly_volume_moving_avg}}
