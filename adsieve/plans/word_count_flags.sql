-- Words = spaces + 1 in the model text; short (< 300) and ultra-short (< 100) flags.
WITH t AS (
  SELECT posting_id,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM postings
), w AS (
  SELECT posting_id, CAST(length(text) - length(replace(text, ' ', '')) + 1 AS INTEGER) AS words FROM t
)
SELECT posting_id, words,
       CAST(CASE WHEN words < 300 THEN 1 ELSE 0 END AS INTEGER) AS short_description,
       CAST(CASE WHEN words < 100 THEN 1 ELSE 0 END AS INTEGER) AS ultra_short_description
FROM w
