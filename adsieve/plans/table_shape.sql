-- Columns of postings with Spark type names, and the table's row and column counts.
SELECT column_name,
       CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM postings) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'postings') AS INTEGER) AS column_count
FROM information_schema.columns
WHERE table_name = 'postings'
