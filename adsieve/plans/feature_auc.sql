-- ROC area of each hand feature alone, ties counting half.
WITH f AS ({{feature_table}}),
r AS (SELECT *, CASE WHEN fraudulent = 't' THEN 1 ELSE 0 END AS y FROM f WHERE fraudulent IN ('t', 'f')),
l AS (
  SELECT 'short_description' AS feature, CAST(coalesce(short_description, 0) AS DOUBLE) AS v, y FROM r
  UNION ALL SELECT 'ultra_short_description', CAST(coalesce(ultra_short_description, 0) AS DOUBLE), y FROM r
  UNION ALL SELECT 'upper_ratio_letters', coalesce(upper_ratio_letters, 0.0), y FROM r
  UNION ALL SELECT 'tags_ratio', coalesce(tags_ratio, 0.0), y FROM r
  UNION ALL SELECT 'spamwords', CAST(coalesce(spamwords, 0) AS DOUBLE), y FROM r
  UNION ALL SELECT 'nohtml_benefits', CASE WHEN nohtml_benefits = 'true' THEN 1.0 ELSE 0.0 END, y FROM r
), byv AS (
  SELECT feature, v, sum(y) AS pos, count(*) - sum(y) AS neg FROM l GROUP BY feature, v
), b AS (
  SELECT feature, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM byv
)
SELECT feature,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM b GROUP BY feature
