-- Spearman matrix: Pearson correlation of mean ranks over complete labelled rows.
WITH l AS (
  SELECT length(title) AS title_len,
         length(coalesce(company_profile, '')) AS company_profile_len,
         length(coalesce(description, '')) AS description_len,
         length(coalesce(requirements, '')) AS requirements_len,
         length(coalesce(benefits, '')) AS benefits_len,
         length(coalesce(department, '') || ' ' || coalesce(company_profile, '') || ' ' ||
                coalesce(description, '') || ' ' || coalesce(requirements, '') || ' ' ||
                coalesce(benefits, '') || ' ' || coalesce(employment_type, '') || ' ' ||
                coalesce(required_experience, '') || ' ' || coalesce(required_education, '') || ' ' ||
                coalesce(industry, '') || ' ' || coalesce(function, '')) AS full_description_len,
         CASE WHEN fraudulent = 't' THEN 1 ELSE 0 END AS label
  FROM postings WHERE fraudulent IN ('t', 'f') AND title IS NOT NULL
), long AS (
  SELECT row_number() OVER () AS rid, * FROM l
), v AS (
  SELECT rid, 'title_len' AS var, title_len AS x FROM long
  UNION ALL SELECT rid, 'company_profile_len', company_profile_len FROM long
  UNION ALL SELECT rid, 'description_len', description_len FROM long
  UNION ALL SELECT rid, 'requirements_len', requirements_len FROM long
  UNION ALL SELECT rid, 'benefits_len', benefits_len FROM long
  UNION ALL SELECT rid, 'full_description_len', full_description_len FROM long
  UNION ALL SELECT rid, 'label', label FROM long
), r AS (
  SELECT rid, var,
         rank() OVER (PARTITION BY var ORDER BY x) + (count(*) OVER (PARTITION BY var, x) - 1) / 2.0 AS rk
  FROM v
)
SELECT a.var AS col_a, b.var AS col_b,
       CASE WHEN stddev_pop(a.rk) = 0 OR stddev_pop(b.rk) = 0 THEN NULL ELSE corr(a.rk, b.rk) END AS rho
FROM r a JOIN r b ON a.rid = b.rid
GROUP BY a.var, b.var
