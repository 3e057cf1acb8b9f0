-- Code-point lengths of title, the four model texts and the ten-field exploration text.
SELECT posting_id, fraudulent,
       CAST(length(title) AS INTEGER) AS title_len,
       CAST(length(coalesce(company_profile, '')) AS INTEGER) AS company_profile_len,
       CAST(length(coalesce(description, '')) AS INTEGER) AS description_len,
       CAST(length(coalesce(requirements, '')) AS INTEGER) AS requirements_len,
       CAST(length(coalesce(benefits, '')) AS INTEGER) AS benefits_len,
       CAST(length(coalesce(department, '') || ' ' || coalesce(company_profile, '') || ' ' ||
                   coalesce(description, '') || ' ' || coalesce(requirements, '') || ' ' ||
                   coalesce(benefits, '') || ' ' || coalesce(employment_type, '') || ' ' ||
                   coalesce(required_experience, '') || ' ' || coalesce(required_education, '') || ' ' ||
                   coalesce(industry, '') || ' ' || coalesce(function, '')) AS INTEGER) AS full_description_len
FROM postings
