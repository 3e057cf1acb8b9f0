-- Each arriving ad's last record in (file_time, file_name, record_no) order and its version count.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY file_time DESC, file_name DESC, record_no DESC) AS rn,
         count(*) OVER (PARTITION BY posting_id) AS versions
  FROM arrivals
)
SELECT posting_id, file_name, record_no, versions, description FROM o WHERE rn = 1
