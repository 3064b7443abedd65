-- Outcome of every review row: applied, superseded, ignored or unmatched.
WITH o AS (SELECT review_id, lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kn, lower(regexp_replace(coalesce(company, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kc, lower(regexp_replace(coalesce(verified, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('yes', 'true', 'y', '1') AS truthy FROM review_overrides),
a AS (SELECT lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kn, lower(regexp_replace(coalesce(company, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kc, count(*) AS n FROM appearances GROUP BY 1, 2),
w AS (SELECT kn, kc, min(review_id) AS win FROM o WHERE truthy GROUP BY 1, 2)
SELECT o.review_id,
  CASE WHEN coalesce(a.n, 0) = 0 THEN 'unmatched' WHEN NOT o.truthy THEN 'ignored'
       WHEN o.review_id = w.win THEN 'applied' ELSE 'superseded' END AS outcome,
  coalesce(a.n, 0) AS matched_rows
FROM o LEFT JOIN a USING (kn, kc) LEFT JOIN w USING (kn, kc)
