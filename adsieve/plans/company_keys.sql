-- Non-empty profile texts of history and arrivals with their 15-hex-digit MD5 id.
SELECT company_profile, ('0x' || substr(md5(company_profile), 1, 15))::BIGINT AS company_id
FROM (SELECT company_profile FROM postings UNION SELECT company_profile FROM arrivals)
WHERE company_profile IS NOT NULL AND company_profile <> ''
