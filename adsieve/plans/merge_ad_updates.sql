-- History upserted with each posting_id's last arrival.
WITH h AS (
  SELECT DISTINCT posting_id, title, location, department, salary_range, company_profile, description, requirements,
         benefits, telecommuting, has_company_logo, has_questions, employment_type, required_experience,
         required_education, industry, function, fraudulent, in_balanced_dataset
  FROM postings
), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY file_time DESC, file_name DESC, record_no DESC) AS rn
    FROM arrivals) x
  WHERE rn = 1
)
SELECT coalesce(a.posting_id, h.posting_id) AS posting_id,
       CASE WHEN a.posting_id IS NOT NULL THEN a.title ELSE h.title END AS title,
       CASE WHEN a.posting_id IS NOT NULL THEN a.location ELSE h.location END AS location,
       CASE WHEN a.posting_id IS NOT NULL THEN a.department ELSE h.department END AS department,
       CASE WHEN a.posting_id IS NOT NULL THEN a.salary_range ELSE h.salary_range END AS salary_range,
       CASE WHEN a.posting_id IS NOT NULL THEN a.company_profile ELSE h.company_profile END AS company_profile,
       CASE WHEN a.posting_id IS NOT NULL THEN a.description ELSE h.description END AS description,
       CASE WHEN a.posting_id IS NOT NULL THEN a.requirements ELSE h.requirements END AS requirements,
       CASE WHEN a.posting_id IS NOT NULL THEN a.benefits ELSE h.benefits END AS benefits,
       CASE WHEN a.posting_id IS NOT NULL THEN a.telecommuting ELSE h.telecommuting END AS telecommuting,
       CASE WHEN a.posting_id IS NOT NULL THEN a.has_company_logo ELSE h.has_company_logo END AS has_company_logo,
       CASE WHEN a.posting_id IS NOT NULL THEN a.has_questions ELSE h.has_questions END AS has_questions,
       CASE WHEN a.posting_id IS NOT NULL THEN a.employment_type ELSE h.employment_type END AS employment_type,
       CASE WHEN a.posting_id IS NOT NULL THEN a.required_experience ELSE h.required_experience END AS required_experience,
       CASE WHEN a.posting_id IS NOT NULL THEN a.required_education ELSE h.required_education END AS required_education,
       CASE WHEN a.posting_id IS NOT NULL THEN a.industry ELSE h.industry END AS industry,
       CASE WHEN a.posting_id IS NOT NULL THEN a.function ELSE h.function END AS function,
       CASE WHEN a.posting_id IS NOT NULL THEN a.fraudulent ELSE h.fraudulent END AS fraudulent,
       CASE WHEN a.posting_id IS NOT NULL THEN a.in_balanced_dataset ELSE h.in_balanced_dataset END AS in_balanced_dataset,
       CASE WHEN a.posting_id IS NOT NULL THEN 'arrival' ELSE 'history' END AS source,
       a.file_name AS last_file
FROM h FULL OUTER JOIN a ON h.posting_id = a.posting_id
