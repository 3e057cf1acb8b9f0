-- Arrival records whose company is not a repeat offender.
SELECT file_name, record_no, posting_id, company_profile FROM arrivals a
WHERE NOT EXISTS (
  SELECT 1 FROM fraud_registry r
  WHERE r.fake_ads > 1 AND r.company_profile <> '' AND r.company_profile = a.company_profile
)
