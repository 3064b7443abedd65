-- Company website per contact: dictionary URL, its retry, the slug guess, or nothing.
WITH c AS (SELECT *, CASE WHEN company IS NULL OR regexp_replace(company, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL ELSE nullif(trim(regexp_replace(regexp_replace(
      coalesce(list_last(list_filter(regexp_split_to_array(company, '[—–-]'), lambda p: regexp_replace(p, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')), company),
      '\([^)]*\)', '', 'g'), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') END AS company_clean FROM appearances),
s AS (SELECT *, regexp_replace(lower(company_clean), '[^a-z0-9]', '', 'g') AS slug FROM c),
d AS (
  SELECT s.company_clean, arg_min(r.domain, r.priority) AS domain
  FROM (SELECT DISTINCT company_clean FROM s WHERE company_clean IS NOT NULL) s
  JOIN domain_rules r ON strpos(lower(s.company_clean), r.keyword) > 0 GROUP BY s.company_clean),
ok AS (
  SELECT url, arg_min(struct_pack(attempt := attempt, final_url := final_url), (attempt, fetched_at)) AS b
  FROM page_snapshot WHERE status = 200 GROUP BY url),
j AS (
  SELECT s.*, m.b AS mb, g.b AS gb
  FROM s LEFT JOIN d USING (company_clean)
  LEFT JOIN ok m ON m.url = 'https://' || d.domain
  LEFT JOIN ok g ON g.url = CASE WHEN length(s.slug) > 0 THEN 'https://www.' || s.slug || '.com' END),
r AS (
  SELECT *,
    CASE WHEN company_clean IS NULL OR company_clean = '' OR company_clean = '–' THEN 'no_company_info'
         WHEN mb IS NOT NULL AND mb.attempt = 1 THEN 'mapped_known_domain'
         WHEN mb IS NOT NULL THEN 'verified_from_mapping'
         WHEN gb IS NOT NULL THEN 'verified_from_slug'
         ELSE 'not_found' END AS domain_note
  FROM j)
SELECT source_order, name, title, company_clean AS company, video_url,
  CASE domain_note WHEN 'mapped_known_domain' THEN mb.final_url WHEN 'verified_from_mapping' THEN mb.final_url
       WHEN 'verified_from_slug' THEN gb.final_url END AS website,
  CASE domain_note WHEN 'no_company_info' THEN 'No company information available'
       WHEN 'not_found' THEN 'Company website not found - manual research required'
       WHEN 'verified_from_slug' THEN gb.final_url ELSE mb.final_url END AS website_source,
  domain_note,
  CASE WHEN domain_note IN ('mapped_known_domain', 'verified_from_mapping') THEN 'high'
       WHEN domain_note = 'verified_from_slug' THEN 'medium' ELSE 'low' END AS domain_confidence
FROM r
