-- Contacts whose first address's domain does not end with the website's host text.
WITH c AS (
  SELECT split_part(replace(replace(replace(website, 'https://', ''), 'http://', ''), 'www.', ''), '/', 1) AS site,
         split_part(email_1, '@', 2) AS edom
  FROM {{enriched_contacts}}
  WHERE coalesce(website, '') <> '' AND strpos(email_1, '@') > 0)
SELECT count(*) AS compared, count(*) FILTER (WHERE site <> '' AND NOT ends_with(edom, site)) AS mismatches
FROM c
