-- Per rule: companies it matches, wins, and loses to an earlier rule.
WITH c AS (SELECT DISTINCT CASE WHEN company IS NULL OR regexp_replace(company, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL ELSE nullif(trim(regexp_replace(regexp_replace(
      coalesce(list_last(list_filter(regexp_split_to_array(company, '[—–-]'), lambda p: regexp_replace(p, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')), company),
      '\([^)]*\)', '', 'g'), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') END AS company_clean FROM appearances),
m AS (SELECT c.company_clean, r.priority FROM c JOIN domain_rules r ON strpos(lower(c.company_clean), r.keyword) > 0
      WHERE c.company_clean IS NOT NULL),
w AS (SELECT company_clean, min(priority) AS priority FROM m GROUP BY company_clean),
mc AS (SELECT priority, count(*) AS matched FROM m GROUP BY priority),
wc AS (SELECT priority, count(*) AS won FROM w GROUP BY priority)
SELECT r.priority, r.keyword, coalesce(mc.matched, 0) AS matched, coalesce(wc.won, 0) AS won,
  coalesce(mc.matched, 0) - coalesce(wc.won, 0) AS shadowed
FROM domain_rules r LEFT JOIN mc USING (priority) LEFT JOIN wc USING (priority)
