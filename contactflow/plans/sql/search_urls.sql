-- Percent-encoded people-search link from name and company.
SELECT source_order, name, company,
  'https://www.linkedin.com/search/results/all/?keywords='
    || replace(url_encode(coalesce(name, '') || ' ' || coalesce(company, '')), '%2F', '/') AS search_url
FROM appearances
