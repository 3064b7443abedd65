-- Most complete, then earliest, row per name key and company key (no title filter).
WITH keyed AS (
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
  FROM appearances
)
SELECT source_order, name, title, company, video_url
FROM keyed
QUALIFY row_number() OVER (PARTITION BY name_key, company_key ORDER BY filled DESC, source_order) = 1
