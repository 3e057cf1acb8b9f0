-- Each ad's five phrases with the highest positive TF-IDF.
WITH t AS ({{phrase_tfidf}}),
r AS (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY tfidf DESC, phrase) AS rank FROM t WHERE tfidf > 0)
SELECT posting_id, CAST(rank AS INTEGER) AS rank, phrase, tfidf FROM r WHERE rank <= 5
