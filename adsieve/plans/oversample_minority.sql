-- Training ads: real ones once, fake ones ratio times.
WITH s AS (SELECT * FROM ({{split_parts}}) x WHERE part = 'train'),
r AS (
  SELECT greatest(count(*) FILTER (WHERE fraudulent = 'f') // count(*) FILTER (WHERE fraudulent = 't'), 1) AS ratio FROM s
)
SELECT posting_id, full_description, short_description, ultra_short_description, upper_ratio_letters,
       tags_ratio, spamwords, upper_wc, has_company_logo, nohtml_benefits, company_id, fraudulent
FROM s JOIN r ON true, range(CAST(CASE WHEN s.fraudulent = 't' THEN r.ratio ELSE 1 END AS BIGINT)) AS copies(i)
