-- Nulls per raw column (export flag excluded).
SELECT 'posting_id' AS column_name, count(*) FILTER (WHERE posting_id IS NULL) AS null_count FROM postings
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM postings
UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL) FROM postings
UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL) FROM postings
UNION ALL SELECT 'salary_range', count(*) FILTER (WHERE salary_range IS NULL) FROM postings
UNION ALL SELECT 'company_profile', count(*) FILTER (WHERE company_profile IS NULL) FROM postings
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM postings
UNION ALL SELECT 'requirements', count(*) FILTER (WHERE requirements IS NULL) FROM postings
UNION ALL SELECT 'benefits', count(*) FILTER (WHERE benefits IS NULL) FROM postings
UNION ALL SELECT 'telecommuting', count(*) FILTER (WHERE telecommuting IS NULL) FROM postings
UNION ALL SELECT 'has_company_logo', count(*) FILTER (WHERE has_company_logo IS NULL) FROM postings
UNION ALL SELECT 'has_questions', count(*) FILTER (WHERE has_questions IS NULL) FROM postings
UNION ALL SELECT 'employment_type', count(*) FILTER (WHERE employment_type IS NULL) FROM postings
UNION ALL SELECT 'required_experience', count(*) FILTER (WHERE required_experience IS NULL) FROM postings
UNION ALL SELECT 'required_education', count(*) FILTER (WHERE required_education IS NULL) FROM postings
UNION ALL SELECT 'industry', count(*) FILTER (WHERE industry IS NULL) FROM postings
UNION ALL SELECT 'function', count(*) FILTER (WHERE function IS NULL) FROM postings
UNION ALL SELECT 'fraudulent', count(*) FILTER (WHERE fraudulent IS NULL) FROM postings
