-- Registry rows replaced by the history's counts where a company has one.
WITH u AS ({{seed_registry_from_history}})
SELECT company_profile, fake_ads FROM (SELECT * FROM fraud_registry WHERE company_profile <> '') r
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.company_profile = r.company_profile)
UNION ALL
SELECT company_profile, fake_ads FROM u
