-- Per label and hand feature: non-null rows, their mean and null rows.
WITH f AS ({{feature_table}}),
l AS (
  SELECT fraudulent, 'short_description' AS feature, CAST(short_description AS DOUBLE) AS v FROM f
  UNION ALL SELECT fraudulent, 'ultra_short_description', CAST(ultra_short_description AS DOUBLE) FROM f
  UNION ALL SELECT fraudulent, 'upper_ratio_letters', upper_ratio_letters FROM f
  UNION ALL SELECT fraudulent, 'tags_ratio', tags_ratio FROM f
  UNION ALL SELECT fraudulent, 'spamwords', CAST(spamwords AS DOUBLE) FROM f
  UNION ALL SELECT fraudulent, 'upper_wc', CAST(upper_wc AS DOUBLE) FROM f
)
SELECT fraudulent, feature, count(v) AS ads, avg(v) AS mean, count(*) FILTER (WHERE v IS NULL) AS nulls
FROM l WHERE fraudulent IN ('t', 'f')
GROUP BY fraudulent, feature
