-- The spam flag as score and prediction for labelled distinct ads.
WITH f AS ({{feature_table}}),
s AS (SELECT CAST(spamwords AS DOUBLE) AS score, CASE WHEN fraudulent = 't' THEN 1 ELSE 0 END AS y
      FROM f WHERE fraudulent IN ('t', 'f')),
tot AS (SELECT sum(y) AS p, count(*) - sum(y) AS n FROM s),
byv AS (SELECT score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY score),
roc AS (
  SELECT sum(pos * (coalesce(below, 0) + 0.5 * neg)) AS u FROM (
    SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM byv)
),
cum AS (
  SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM byv
),
pts AS (
  SELECT row_number() OVER (ORDER BY score DESC) AS k, CAST(tp AS DOUBLE) / (SELECT p FROM tot) AS rec,
         CAST(tp AS DOUBLE) / (tp + fp) AS prec
  FROM cum
),
steps AS (
  SELECT rec - coalesce(lag(rec) OVER (ORDER BY k), 0.0) AS dr,
         prec + coalesce(lag(prec) OVER (ORDER BY k), prec) AS ps
  FROM pts
),
counts AS (
  SELECT count(*) FILTER (WHERE score = 1 AND y = 1) AS tp, count(*) FILTER (WHERE score = 1 AND y = 0) AS fp,
         count(*) FILTER (WHERE score <> 1 AND y = 0) AS tn, count(*) FILTER (WHERE score <> 1 AND y = 1) AS fn
  FROM s
)
SELECT CASE WHEN tot.p = 0 OR tot.n = 0 THEN NULL ELSE roc.u / (tot.p * tot.n) END AS roc_auc,
       CASE WHEN tot.p = 0 OR tot.n = 0 THEN NULL ELSE (SELECT sum(dr * ps / 2) FROM steps) END AS pr_auc,
       counts.tp, counts.fp, counts.tn, counts.fn
FROM tot, roc, counts
