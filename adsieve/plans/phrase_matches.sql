-- Phrase matches from runs of word classes: lag marks run starts, a running sum numbers runs,
-- lead looks ahead to the following runs.
WITH tg AS ({{pos_tag_lemmas}}),
c AS (
  SELECT posting_id, pos, lemma,
         CASE WHEN starts_with(tag, 'NN') THEN 'N' WHEN starts_with(tag, 'VB') THEN 'V'
              WHEN starts_with(tag, 'JJ') THEN 'J' ELSE 'O' END AS cls
  FROM tg
), f AS (
  SELECT *, CASE WHEN lag(cls) OVER (PARTITION BY posting_id ORDER BY pos) IS DISTINCT FROM cls THEN 1 ELSE 0 END AS new_run
  FROM c
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY posting_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM f
), runs AS (
  SELECT posting_id, run, min(cls) AS cls, min(pos) AS s, count(*) AS len,
         string_agg(lemma, ' ' ORDER BY pos) AS txt, arg_min(lemma, pos) AS first
  FROM r GROUP BY posting_id, run
), nx AS (
  SELECT *,
         lead(cls, 1) OVER w AS c1, lead(cls, 2) OVER w AS c2, lead(cls, 3) OVER w AS c3,
         lead(txt, 1) OVER w AS t1, lead(txt, 2) OVER w AS t2,
         lead(first, 1) OVER w AS f1, lead(first, 2) OVER w AS f2, lead(first, 3) OVER w AS f3
  FROM runs WINDOW w AS (PARTITION BY posting_id ORDER BY run)
)
SELECT posting_id, 0 AS pattern_no, 'JJ+ NN' AS pattern, CAST(s AS INTEGER) AS start_pos, txt || ' ' || f1 AS phrase
FROM nx WHERE cls = 'J' AND c1 = 'N'
UNION ALL SELECT posting_id, 1, 'NN+ NN', CAST(s AS INTEGER), txt FROM nx WHERE cls = 'N' AND len >= 2
UNION ALL SELECT posting_id, 2, 'VB+ NN', CAST(s AS INTEGER), txt || ' ' || f1 FROM nx WHERE cls = 'V' AND c1 = 'N'
UNION ALL SELECT posting_id, 3, 'NN', CAST(pos AS INTEGER), lemma FROM c WHERE cls = 'N'
UNION ALL SELECT posting_id, 4, 'VB+ NN+ JJ+ NN', CAST(s AS INTEGER), txt || ' ' || t1 || ' ' || t2 || ' ' || f3
FROM nx WHERE cls = 'V' AND c1 = 'N' AND c2 = 'J' AND c3 = 'N'
UNION ALL SELECT posting_id, 5, 'VB+ JJ+ NN', CAST(s AS INTEGER), txt || ' ' || t1 || ' ' || f2
FROM nx WHERE cls = 'V' AND c1 = 'J' AND c2 = 'N'
