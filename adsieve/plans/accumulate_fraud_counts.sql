-- Registry plus one per spam-flagged record of non-offender companies.
WITH scored AS (
  SELECT a.company_profile,
         coalesce(a.company_profile, '') || ' ' || coalesce(a.description, '') || ' ' ||
         coalesce(a.requirements, '') || ' ' || coalesce(a.benefits, '') AS text
  FROM arrivals a
  WHERE NOT EXISTS (
    SELECT 1 FROM fraud_registry r
    WHERE r.fake_ads > 1 AND r.company_profile <> '' AND r.company_profile = a.company_profile)
), flagged AS (
  SELECT company_profile, count(*) AS n FROM scored
  WHERE company_profile IS NOT NULL AND company_profile <> ''
    AND (regexp_matches(text, 'RIGHT NOW')
         OR regexp_matches(lower(text),
            'six figure salary|adventur|get[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*cash|fantastic income|your own boss|urgently|quick advancement|high earnings|earliest|img|bright future|_{40}|no[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*recruiters|data[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*entry|typist|click here|work from home|internet access|clerk'))
  GROUP BY company_profile
)
SELECT coalesce(r.company_profile, f.company_profile) AS company_profile,
       CAST(coalesce(r.fake_ads, 0) + coalesce(f.n, 0) AS BIGINT) AS fake_ads
FROM (SELECT * FROM fraud_registry WHERE company_profile <> '') r
FULL OUTER JOIN flagged f ON r.company_profile = f.company_profile
