-- Lexicon tag, else the longest matching suffix's tag, else NN.
SELECT x.posting_id, x.pos, x.lemma,
       coalesce(w.tag,
                (SELECT s.tag FROM pos_suffixes s WHERE ends_with(x.lemma, s.suffix)
                 ORDER BY length(s.suffix) DESC LIMIT 1),
                'NN') AS tag
FROM ({{lemmatize_tokens}}) x LEFT JOIN pos_lexicon w ON w.word = x.lemma
