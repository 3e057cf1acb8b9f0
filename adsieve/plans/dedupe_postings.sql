-- Distinct rows of the history.
SELECT DISTINCT * FROM postings
