-- ASCII capitals over non-space characters of the model text; upper_wc is always 1.
WITH t AS (
  SELECT posting_id,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM postings
)
SELECT posting_id,
       CAST(length(regexp_replace(text, '[^A-Z]', '', 'g')) AS DOUBLE)
         / nullif(length(replace(text, ' ', '')), 0) AS upper_ratio_letters,
       CAST(1 AS INTEGER) AS upper_wc
FROM t
