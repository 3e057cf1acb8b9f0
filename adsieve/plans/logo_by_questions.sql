-- Rows per value of has_company_logo against has_questions = 'f' / 't', with shares rounded half up to 2 decimals.
WITH c AS (
  SELECT coalesce(has_company_logo, 'null') AS has_company_logo_has_questions,
         count(*) FILTER (WHERE has_questions = 'f') AS f,
         count(*) FILTER (WHERE has_questions = 't') AS t
  FROM postings GROUP BY 1
)
SELECT has_company_logo_has_questions, f, t,
       CASE WHEN f + t = 0 THEN NULL ELSE ((200 * f + f + t) // (2 * (f + t))) / 100.0 END AS f_rp,
       CASE WHEN f + t = 0 THEN NULL ELSE ((200 * t + f + t) // (2 * (f + t))) / 100.0 END AS t_rp
FROM c
