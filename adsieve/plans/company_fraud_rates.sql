-- Ads, fake ads and fake share per company among distinct labelled ads.
WITH a AS (SELECT DISTINCT * FROM postings WHERE fraudulent IN ('t', 'f'))
SELECT nullif(company_profile, '') AS company_profile, count(*) AS ads,
       count(*) FILTER (WHERE fraudulent = 't') AS fake_ads,
       CAST(count(*) FILTER (WHERE fraudulent = 't') AS DOUBLE) / count(*) AS fake_share
FROM a GROUP BY 1
