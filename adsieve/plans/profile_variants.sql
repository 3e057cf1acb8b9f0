-- Normal forms of profile text reached by two or more exact texts.
WITH p AS (
  SELECT company_profile FROM postings UNION ALL SELECT company_profile FROM arrivals
), n AS (
  SELECT company_profile, trim(regexp_replace(lower(company_profile), '[ \t\n\r]+', ' ', 'g')) AS norm
  FROM p WHERE company_profile IS NOT NULL AND company_profile <> ''
)
SELECT min(company_profile) AS first_text, count(DISTINCT company_profile) AS variants, count(*) AS ads
FROM n GROUP BY norm HAVING count(DISTINCT company_profile) >= 2
