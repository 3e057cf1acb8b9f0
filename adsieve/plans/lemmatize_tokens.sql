-- Each token with its dictionary lemma, or itself.
SELECT t.posting_id, t.pos, t.token, coalesce(l.lemma, t.token) AS lemma
FROM ({{ad_tokens}}) t LEFT JOIN lemma_forms l ON l.form = t.token
