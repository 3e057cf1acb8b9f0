-- Real and fake training ads and max(1, floor(real / fake)); null without fakes.
WITH c AS (
  SELECT count(*) FILTER (WHERE fraudulent = 'f') AS real_ads, count(*) FILTER (WHERE fraudulent = 't') AS fake_ads
  FROM ({{split_parts}}) s WHERE part = 'train'
)
SELECT real_ads, fake_ads,
       CAST(CASE WHEN fake_ads = 0 THEN NULL ELSE greatest(real_ads // fake_ads, 1) END AS INTEGER) AS ratio
FROM c
