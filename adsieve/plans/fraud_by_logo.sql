-- Rows per value of fraudulent against has_company_logo = 'f' / 't', with shares rounded half up to 2 decimals.
WITH c AS (
  SELECT coalesce(fraudulent, 'null') AS fraudulent_has_company_logo,
         count(*) FILTER (WHERE has_company_logo = 'f') AS f,
         count(*) FILTER (WHERE has_company_logo = 't') AS t
  FROM postings GROUP BY 1
)
SELECT fraudulent_has_company_logo, f, t,
       CASE WHEN f + t = 0 THEN NULL ELSE ((200 * f + f + t) // (2 * (f + t))) / 100.0 END AS f_rp,
       CASE WHEN f + t = 0 THEN NULL ELSE ((200 * t + f + t) // (2 * (f + t))) / 100.0 END AS t_rp
FROM c
