-- Review sheet: each distinct senior contact with its cleaned company and search link,
-- not yet verified.
SELECT s.source_order, s.name, c.company_clean AS company,
  'https://www.linkedin.com/search/results/all/?keywords='
    || replace(url_encode(coalesce(s.name, '') || ' ' || coalesce(c.company_clean, '')), '%2F', '/') AS search_url,
  CAST(NULL AS VARCHAR) AS verification_source, 'no' AS verified, CAST(NULL AS DATE) AS verified_at
FROM {{senior_contacts}} s
JOIN {{clean_companies}} c USING (source_order)
