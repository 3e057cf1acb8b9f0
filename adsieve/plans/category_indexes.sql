-- Values numbered by falling count, ties by value, null last, over distinct ads.
WITH f AS ({{feature_table}}),
p AS (SELECT DISTINCT posting_id, coalesce(company_profile, '') AS company_profile FROM postings),
l AS (
  SELECT 'company_profile' AS column_name, p.company_profile AS value FROM p
  UNION ALL SELECT 'has_company_logo', has_company_logo FROM f
  UNION ALL SELECT 'nohtml_benefits', nohtml_benefits FROM f
), c AS (
  SELECT column_name, value, count(*) AS rows FROM l GROUP BY column_name, value
)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, rows DESC, value) - 1 AS DOUBLE) AS idx
FROM c
