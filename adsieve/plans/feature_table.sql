-- One feature row per distinct ad.
WITH ads AS (
  SELECT DISTINCT * FROM postings
), t AS (
  SELECT *,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS full_description
  FROM ads
), w AS (
  SELECT *, length(full_description) - length(replace(full_description, ' ', '')) + 1 AS words FROM t
)
SELECT posting_id,
       full_description,
       CAST(CASE WHEN words < 300 THEN 1 ELSE 0 END AS INTEGER) AS short_description,
       CAST(CASE WHEN words < 100 THEN 1 ELSE 0 END AS INTEGER) AS ultra_short_description,
       CAST(length(regexp_replace(full_description, '[^A-Z]', '', 'g')) AS DOUBLE)
         / nullif(length(replace(full_description, ' ', '')), 0) AS upper_ratio_letters,
       CAST(length(full_description) - length(replace(replace(full_description, '<', ''), '>', '')) AS DOUBLE)
         / words AS tags_ratio,
       CAST(CASE WHEN regexp_matches(full_description, 'RIGHT NOW')
                   OR regexp_matches(lower(full_description),
                      'six figure salary|adventur|get[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*cash|fantastic income|your own boss|urgently|quick advancement|high earnings|earliest|img|bright future|_{40}|no[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*recruiters|data[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*entry|typist|click here|work from home|internet access|clerk')
                 THEN 1 ELSE 0 END AS INTEGER) AS spamwords,
       CAST(1 AS INTEGER) AS upper_wc,
       has_company_logo,
       CASE WHEN NOT contains(coalesce(benefits, ''), '<ul>')
             AND NOT contains(coalesce(requirements, ''), '<ol>')
             AND NOT contains(coalesce(requirements, ''), '<li>') THEN 'true' ELSE 'false' END AS nohtml_benefits,
       CASE WHEN company_profile IS NULL OR company_profile = '' THEN NULL
            ELSE ('0x' || substr(md5(company_profile), 1, 15))::BIGINT END AS company_id,
       fraudulent
FROM w
