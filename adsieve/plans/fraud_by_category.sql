-- Ads, fake ads and fake share per value of six categorical columns (distinct labelled ads).
WITH a AS (SELECT DISTINCT * FROM postings WHERE fraudulent IN ('t', 'f')),
l AS (
  SELECT 'department' AS column_name, department AS value, fraudulent FROM a
  UNION ALL SELECT 'employment_type', employment_type, fraudulent FROM a
  UNION ALL SELECT 'required_experience', required_experience, fraudulent FROM a
  UNION ALL SELECT 'required_education', required_education, fraudulent FROM a
  UNION ALL SELECT 'industry', industry, fraudulent FROM a
  UNION ALL SELECT 'function', function, fraudulent FROM a
)
SELECT column_name, value, count(*) AS ads, count(*) FILTER (WHERE fraudulent = 't') AS fake_ads,
       CAST(count(*) FILTER (WHERE fraudulent = 't') AS DOUBLE) / count(*) AS fake_share
FROM l GROUP BY column_name, value
