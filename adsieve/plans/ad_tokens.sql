-- Tokens of each distinct ad: lower-cased, non-letters removed, split on Unicode white space, empties dropped.
WITH ads AS (
  SELECT DISTINCT posting_id,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM postings
), l AS (
  SELECT posting_id,
         list_filter(string_split_regex(
           regexp_replace(lower(text), '[^\p{L}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
           '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: x <> '') AS toks
  FROM ads
), s AS (
  SELECT posting_id, toks, generate_subscripts(toks, 1) AS i FROM l
)
SELECT posting_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM s
