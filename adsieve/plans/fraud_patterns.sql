-- All subsets of the nine columns, counted over every distinct labelled ad.
WITH ads AS (
    SELECT coalesce(telecommuting, '') AS telecommuting,
        coalesce(has_company_logo, '') AS has_company_logo,
        coalesce(has_questions, '') AS has_questions,
        coalesce(department, '') AS department,
        coalesce(employment_type, '') AS employment_type,
        coalesce(required_experience, '') AS required_experience,
        coalesce(required_education, '') AS required_education,
        coalesce(industry, '') AS industry,
        coalesce(function, '') AS function,
        fraudulent = 't' AS fake
    FROM (SELECT DISTINCT * FROM postings)
    WHERE fraudulent IN ('t', 'f')
), subsets AS (
    SELECT telecommuting, has_company_logo, has_questions, department, employment_type, required_experience, required_education, industry, function,
        count(*) AS ads, count(*) FILTER (WHERE fake) AS fake_ads,
        grouping(telecommuting, has_company_logo, has_questions, department, employment_type, required_experience, required_education, industry, function) AS unset
    FROM ads GROUP BY CUBE (telecommuting, has_company_logo, has_questions, department, employment_type, required_experience, required_education, industry, function)
)
SELECT telecommuting, has_company_logo, has_questions, department, employment_type, required_experience, required_education, industry, function,
    ads, fake_ads, fake_ads / ads AS fake_share
FROM subsets
WHERE unset <> 511 AND fake_ads > 0 AND fake_ads * 20 >= (SELECT count(*) FROM ads WHERE fake)
