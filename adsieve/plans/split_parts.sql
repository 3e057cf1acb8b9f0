-- Labelled distinct ads with their part: train when the MD5 bucket of '42:<id>' is below 0.7 * 2^32.
SELECT f.*,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(posting_id AS VARCHAR)), 1, 8))::BIGINT < 3006477107
            THEN 'train' ELSE 'test' END AS part
FROM ({{feature_table}}) f
WHERE fraudulent IN ('t', 'f')
