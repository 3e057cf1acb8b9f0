-- Registry companies above one fake ad that appear in the arrivals, with their record counts.
WITH b AS (
  SELECT company_profile, count(*) AS batch_ads FROM arrivals
  WHERE company_profile IS NOT NULL AND company_profile <> '' GROUP BY company_profile
)
SELECT r.company_profile, r.fake_ads, b.batch_ads
FROM fraud_registry r JOIN b ON r.company_profile = b.company_profile
WHERE r.fake_ads > 1 AND r.company_profile <> ''
