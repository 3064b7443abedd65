-- Groups of senior contacts merged by deduplication, with size and survivor.
WITH senior AS (
  SELECT *
  FROM appearances
  WHERE title IS NOT NULL
    AND regexp_replace(title, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
    AND strpos(title, '(Title not stated)') = 0
    AND strpos(title, '(Title not specified)') = 0
    AND strpos(title, '—') = 0
    AND NOT regexp_matches(title, '(?i)(^|[^\pL\pN_])(Assistant|Assistant to|Associate|Junior|Intern|Analyst|Consultant|Advisor|Lecturer|Professor|Former|Retired)($|[^\pL\pN_])')
    AND NOT regexp_matches(title, '(?i)(^|[^\pL\pN_])Ex-')
    AND regexp_matches(title, '(?i)(^|[^\pL\pN_])(CEO|CMO|CFO|CTO|COO|Chief|C-Suite|CSuite|VP|Vice President|SVP|EVP|President|Director|Managing Director|Global Head|Head of|Head|GM|Founder)($|[^\pL\pN_])')
),
keyed AS (
  SELECT *,
    coalesce(trim(regexp_replace(
      replace(replace(translate(lower(name), '"''', ''), ' (jj)', ''), '(jj)', ''),
      '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS name_key,
    coalesce(trim(regexp_replace(
      split_part(split_part(lower(company), '—', 1), '-', 1),
      '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS company_key,
    (CASE WHEN coalesce(name, '') <> '' THEN 1 ELSE 0 END
     + CASE WHEN coalesce(title, '') <> '' THEN 1 ELSE 0 END
     + CASE WHEN coalesce(company, '') <> '' THEN 1 ELSE 0 END
     + CASE WHEN coalesce(video_url, '') <> '' THEN 1 ELSE 0 END) AS filled
  FROM senior
)
SELECT name_key, company_key, count(*) AS rows,
  arg_min(source_order, (-filled, source_order)) AS survivor_order, count(*) - 1 AS removed
FROM keyed GROUP BY name_key, company_key HAVING count(*) > 1
