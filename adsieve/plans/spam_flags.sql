-- 1 when the model text matches a spam pattern.  \s is spelled as Java's white-space class.
WITH t AS (
  SELECT posting_id,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM postings
)
SELECT posting_id,
       CAST(CASE WHEN regexp_matches(text, 'RIGHT NOW')
                   OR regexp_matches(lower(text),
                      'six figure salary|adventur|get[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*cash|fantastic income|your own boss|urgently|quick advancement|high earnings|earliest|img|bright future|_{40}|no[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*recruiters|data[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*entry|typist|click here|work from home|internet access|clerk')
                 THEN 1 ELSE 0 END AS INTEGER) AS spamwords
FROM t
