-- The first twenty distinct fake ads by posting_id, description untouched.
SELECT DISTINCT posting_id, description FROM postings WHERE fraudulent = 't' ORDER BY posting_id LIMIT 20
