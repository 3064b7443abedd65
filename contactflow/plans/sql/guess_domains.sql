-- Slug of the cleaned company, the guessed site and the guessed e-mail domain.
WITH c AS (SELECT source_order, CASE WHEN company IS NULL OR regexp_replace(company, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL ELSE nullif(trim(regexp_replace(regexp_replace(
      coalesce(list_last(list_filter(regexp_split_to_array(company, '[—–-]'), lambda p: regexp_replace(p, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')), company),
      '\([^)]*\)', '', 'g'), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') END AS company_clean FROM appearances),
s AS (SELECT *, regexp_replace(lower(company_clean), '[^a-z0-9]', '', 'g') AS slug FROM c)
SELECT source_order, company_clean, slug,
  CASE WHEN length(slug) > 0 THEN 'https://www.' || slug || '.com' END AS slug_url,
  CASE WHEN length(slug) BETWEEN 3 AND 15 THEN slug || '.com' END AS email_domain
FROM s
