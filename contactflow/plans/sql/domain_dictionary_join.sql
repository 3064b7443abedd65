-- Each distinct cleaned company with the first dictionary rule whose keyword it contains.
WITH c AS (SELECT DISTINCT CASE WHEN company IS NULL OR regexp_replace(company, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL ELSE nullif(trim(regexp_replace(regexp_replace(
      coalesce(list_last(list_filter(regexp_split_to_array(company, '[—–-]'), lambda p: regexp_replace(p, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')), company),
      '\([^)]*\)', '', 'g'), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') END AS company_clean FROM appearances),
m AS (
  SELECT c.company_clean, arg_min(r.domain, r.priority) AS domain, min(r.priority) AS priority
  FROM c JOIN domain_rules r ON strpos(lower(c.company_clean), r.keyword) > 0
  GROUP BY c.company_clean)
SELECT c.company_clean, m.priority, m.domain,
  CASE WHEN m.domain IS NOT NULL THEN 'https://' || m.domain END AS mapped_url
FROM c LEFT JOIN m USING (company_clean)
WHERE c.company_clean IS NOT NULL
