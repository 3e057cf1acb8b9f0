-- Files whose full record sequence equals an earlier file's.
WITH rec AS (
  SELECT file_name, file_time, record_no,
         list_value(posting_id::VARCHAR, title, location, department, salary_range, company_profile, description,
                    requirements, benefits, telecommuting, has_company_logo, has_questions, employment_type,
                    required_experience, required_education, industry, function, fraudulent,
                    in_balanced_dataset, posted_at::VARCHAR) AS r
  FROM arrivals
), files AS (
  SELECT file_name, min(file_time) AS file_time, count(*) AS records,
         list(list_value(record_no::VARCHAR, r::VARCHAR) ORDER BY record_no) AS content
  FROM rec GROUP BY file_name
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY file_time, file_name) AS original
  FROM files
)
SELECT file_name, original, records FROM ranked WHERE file_name <> original
