-- Per label, the fifty phrases found in most ads of that label.
WITH m AS (SELECT DISTINCT posting_id, phrase FROM ({{phrase_matches}}) x),
lab AS (SELECT DISTINCT posting_id, fraudulent FROM postings WHERE fraudulent IN ('t', 'f')),
per AS (SELECT fraudulent, count(*) AS label_ads FROM lab GROUP BY fraudulent),
c AS (SELECT lab.fraudulent, m.phrase, count(*) AS ads FROM m JOIN lab ON lab.posting_id = m.posting_id
      GROUP BY lab.fraudulent, m.phrase),
r AS (SELECT *, row_number() OVER (PARTITION BY fraudulent ORDER BY ads DESC, phrase) AS rank FROM c)
SELECT r.fraudulent, CAST(r.rank AS INTEGER) AS rank, r.phrase, r.ads, CAST(r.ads AS DOUBLE) / per.label_ads AS share
FROM r JOIN per ON per.fraudulent = r.fraudulent
WHERE r.rank <= 50
