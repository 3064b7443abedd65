-- Contacts whose title names a senior role by whole words, with no denied
-- term, no placeholder and no em dash.
SELECT source_order, name, title, company, video_url
FROM appearances
WHERE title IS NOT NULL
  AND regexp_replace(title, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
  AND strpos(title, '(Title not stated)') = 0
  AND strpos(title, '(Title not specified)') = 0
  AND strpos(title, '—') = 0
  AND NOT regexp_matches(title, '(?i)(^|[^\pL\pN_])(Assistant|Assistant to|Associate|Junior|Intern|Analyst|Consultant|Advisor|Lecturer|Professor|Former|Retired)($|[^\pL\pN_])')
  AND NOT regexp_matches(title, '(?i)(^|[^\pL\pN_])Ex-')
  AND regexp_matches(title, '(?i)(^|[^\pL\pN_])(CEO|CMO|CFO|CTO|COO|Chief|C-Suite|CSuite|VP|Vice President|SVP|EVP|President|Director|Managing Director|Global Head|Head of|Head|GM|Founder)($|[^\pL\pN_])')
