-- Each repeat offender's count plus one.
SELECT r.company_profile, r.fake_ads + 1 AS fake_ads
FROM fraud_registry r
WHERE r.fake_ads > 1 AND r.company_profile <> ''
  AND EXISTS (SELECT 1 FROM arrivals a WHERE a.company_profile = r.company_profile)
