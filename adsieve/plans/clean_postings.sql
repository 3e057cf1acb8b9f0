-- Every row without the export flag, free-text nulls as empty strings.
SELECT posting_id, title, coalesce(location, '') AS location, coalesce(department, '') AS department,
       salary_range, coalesce(company_profile, '') AS company_profile,
       coalesce(description, '') AS description, coalesce(requirements, '') AS requirements,
       coalesce(benefits, '') AS benefits, telecommuting, has_company_logo, has_questions,
       coalesce(employment_type, '') AS employment_type, coalesce(required_experience, '') AS required_experience,
       coalesce(required_education, '') AS required_education, coalesce(industry, '') AS industry,
       coalesce(function, '') AS function, fraudulent
FROM postings
