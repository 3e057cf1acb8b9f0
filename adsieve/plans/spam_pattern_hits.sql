-- Real and fake (distinct, labelled) ads matched by each of the twenty patterns.
WITH ads AS (
  SELECT DISTINCT * FROM postings WHERE fraudulent IN ('t', 'f')
), t AS (
  SELECT fraudulent,
         coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
         coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS text
  FROM ads
), p(pattern, rx, exact) AS (
  VALUES ('six figure salary', 'six figure salary', false),
         ('adventur', 'adventur', false),
         ('get\s*\w*\s*cash', 'get[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*cash', false),
         ('fantastic income', 'fantastic income', false),
         ('RIGHT NOW', 'RIGHT NOW', true),
         ('your own boss', 'your own boss', false),
         ('urgently', 'urgently', false),
         ('quick advancement', 'quick advancement', false),
         ('high earnings', 'high earnings', false),
         ('earliest', 'earliest', false),
         ('img', 'img', false),
         ('bright future', 'bright future', false),
         ('_{40}', '_{40}', false),
         ('no\s*\w*\s*recruiters', 'no[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*recruiters', false),
         ('data\s*\w*\s*entry', 'data[\t\n\x0B\f\r ]*\w*[\t\n\x0B\f\r ]*entry', false),
         ('typist', 'typist', false),
         ('click here', 'click here', false),
         ('work from home', 'work from home', false),
         ('internet access', 'internet access', false),
         ('clerk', 'clerk', false)
), hits AS (
  SELECT p.pattern,
         count(*) FILTER (WHERE t.fraudulent = 'f'
                            AND regexp_matches(CASE WHEN p.exact THEN t.text ELSE lower(t.text) END, p.rx)) AS real_ads,
         count(*) FILTER (WHERE t.fraudulent = 't'
                            AND regexp_matches(CASE WHEN p.exact THEN t.text ELSE lower(t.text) END, p.rx)) AS fake_ads
  FROM p LEFT JOIN t ON true
  GROUP BY p.pattern
)
SELECT pattern, real_ads, fake_ads,
       CASE WHEN real_ads + fake_ads = 0 THEN NULL ELSE CAST(fake_ads AS DOUBLE) / (real_ads + fake_ads) END AS fake_share
FROM hits
