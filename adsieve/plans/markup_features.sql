-- Angle brackets per word, and 'true' when the ad has no HTML list markers.
WITH t AS (
  SELECT posting_id, benefits, requirements,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM postings
)
SELECT posting_id,
       CAST(length(text) - length(replace(replace(text, '<', ''), '>', '')) AS DOUBLE)
         / (length(text) - length(replace(text, ' ', '')) + 1) AS tags_ratio,
       CASE WHEN NOT contains(coalesce(benefits, ''), '<ul>')
             AND NOT contains(coalesce(requirements, ''), '<ol>')
             AND NOT contains(coalesce(requirements, ''), '<li>') THEN 'true' ELSE 'false' END AS nohtml_benefits
FROM t
