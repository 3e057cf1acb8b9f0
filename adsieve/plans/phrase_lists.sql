-- Each distinct ad's phrases ordered by start position, then pattern order; empty when none.
WITH m AS ({{phrase_matches}}),
ids AS (SELECT DISTINCT posting_id FROM postings),
l AS (SELECT posting_id, list(phrase ORDER BY start_pos, pattern_no) AS phrases FROM m GROUP BY posting_id)
SELECT ids.posting_id, coalesce(l.phrases, []::VARCHAR[]) AS phrases
FROM ids LEFT JOIN l ON l.posting_id = ids.posting_id
