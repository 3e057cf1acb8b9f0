-- Distinct non-empty profiles per table and rows without one.
SELECT 'postings' AS table_name,
       count(DISTINCT nullif(company_profile, '')) AS companies,
       count(*) FILTER (WHERE company_profile IS NULL OR company_profile = '') AS no_profile_rows
FROM postings
UNION ALL
SELECT 'arrivals', count(DISTINCT nullif(company_profile, '')),
       count(*) FILTER (WHERE company_profile IS NULL OR company_profile = '') FROM arrivals
UNION ALL
SELECT 'fraud_registry', count(DISTINCT nullif(company_profile, '')),
       count(*) FILTER (WHERE company_profile IS NULL OR company_profile = '') FROM fraud_registry
