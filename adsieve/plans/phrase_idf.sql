-- ln((n + 1) / (df + 1)) for phrases in at least five ads, else 0.
WITH v AS ({{phrase_vocabulary}}),
n AS (SELECT count(DISTINCT posting_id) AS n FROM postings)
SELECT phrase, doc_count,
       CASE WHEN doc_count >= 5 THEN ln((n.n + 1.0) / (doc_count + 1.0)) ELSE 0.0 END AS idf
FROM v, n
