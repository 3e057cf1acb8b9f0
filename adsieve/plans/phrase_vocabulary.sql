-- Occurrences and ads per phrase.
SELECT phrase, count(*) AS term_count, count(DISTINCT posting_id) AS doc_count
FROM ({{phrase_matches}}) m GROUP BY phrase
