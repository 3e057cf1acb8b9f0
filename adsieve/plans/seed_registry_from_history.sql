-- Distinct fake ads per non-empty company profile.
SELECT company_profile, count(DISTINCT posting_id) AS fake_ads FROM postings
WHERE fraudulent = 't' AND company_profile IS NOT NULL AND company_profile <> ''
GROUP BY company_profile
