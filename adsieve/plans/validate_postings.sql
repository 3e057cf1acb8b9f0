-- Rows failing a value rule, with the failed rule names in ascending order.
WITH r AS (
  SELECT posting_id,
         list_sort(list_filter([
           CASE WHEN fraudulent IS NULL OR fraudulent NOT IN ('t', 'f') THEN 'bad_label' END,
           CASE WHEN has_company_logo IS NULL OR has_company_logo NOT IN ('t', 'f') THEN 'bad_logo' END,
           CASE WHEN has_questions IS NULL OR has_questions NOT IN ('t', 'f') THEN 'bad_questions' END,
           CASE WHEN telecommuting IS NULL OR telecommuting NOT IN ('t', 'f') THEN 'bad_telecommuting' END,
           CASE WHEN title IS NULL THEN 'no_title' END], lambda x: x IS NOT NULL)) AS reasons
  FROM postings
)
SELECT posting_id, reasons FROM r WHERE len(reasons) > 0
