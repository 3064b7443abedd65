-- Distinct senior contacts with website, review-sheet verification (keyed on trimmed,
-- lower-cased name and cleaned company; earliest truthy review wins) and e-mail guesses.
WITH w AS (
  SELECT w.* FROM {{_email_work}} w JOIN {{senior_contacts}} s USING (source_order)),
o AS (
  SELECT lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kn,
    lower(regexp_replace(coalesce(company, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kc,
    arg_min(struct_pack(src := nullif(regexp_replace(verification_source, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), at := verified_at), review_id) AS v
  FROM review_overrides
  WHERE lower(regexp_replace(coalesce(verified, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('yes', 'true', 'y', '1')
  GROUP BY 1, 2),
k AS (
  SELECT *,
    lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kn,
    lower(regexp_replace(coalesce(company, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS kc
  FROM w)
SELECT k.source_order, k.name, k.title, k.company, k.video_url, k.website, k.website_source,
  k.domain_note, k.domain_confidence,
  o.v IS NOT NULL AS verified, o.v.src AS verification_source,
  CASE WHEN o.v IS NOT NULL THEN coalesce(o.v.at, DATE '2026-07-01') END AS verified_at,
  k.email_1, k.email_2,
  CASE WHEN strpos(k.email_1, 'first.last') > 0 THEN 'high' WHEN k.email_1 IS NOT NULL THEN 'medium' ELSE 'low' END
    AS email_confidence
FROM k LEFT JOIN o USING (kn, kc)
