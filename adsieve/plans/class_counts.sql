-- Rows per label value, null included.
SELECT fraudulent, count(*) AS ads FROM postings GROUP BY fraudulent
