-- posting_id and the four model fields joined by single spaces, nulls as empty.
SELECT posting_id,
       coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' ||
       coalesce(requirements, '') || ' ' || coalesce(benefits, '') AS full_description
FROM postings
