-- Lemmas that are not stop words, with their positions.
SELECT posting_id, pos, lemma FROM ({{lemmatize_tokens}}) x
WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = x.lemma)
