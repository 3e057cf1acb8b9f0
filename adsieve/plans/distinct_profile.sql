-- Distinct values per raw column, null counted as one value when present.
SELECT 'posting_id' AS column_name, count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM postings
UNION ALL SELECT 'title', count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'location', count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'department', count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'salary_range', count(DISTINCT salary_range) + max(CASE WHEN salary_range IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'company_profile', count(DISTINCT company_profile) + max(CASE WHEN company_profile IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'description', count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'requirements', count(DISTINCT requirements) + max(CASE WHEN requirements IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'benefits', count(DISTINCT benefits) + max(CASE WHEN benefits IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'telecommuting', count(DISTINCT telecommuting) + max(CASE WHEN telecommuting IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'has_company_logo', count(DISTINCT has_company_logo) + max(CASE WHEN has_company_logo IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'has_questions', count(DISTINCT has_questions) + max(CASE WHEN has_questions IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'employment_type', count(DISTINCT employment_type) + max(CASE WHEN employment_type IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'required_experience', count(DISTINCT required_experience) + max(CASE WHEN required_experience IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'required_education', count(DISTINCT required_education) + max(CASE WHEN required_education IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'industry', count(DISTINCT industry) + max(CASE WHEN industry IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'function', count(DISTINCT function) + max(CASE WHEN function IS NULL THEN 1 ELSE 0 END) FROM postings
UNION ALL SELECT 'fraudulent', count(DISTINCT fraudulent) + max(CASE WHEN fraudulent IS NULL THEN 1 ELSE 0 END) FROM postings
