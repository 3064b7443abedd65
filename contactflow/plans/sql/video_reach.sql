-- Per video link: appearances, distinct speakers by name key, and page liveness.
WITH a AS (
  SELECT video_url,
    coalesce(trim(regexp_replace(
      replace(replace(translate(lower(name), '"''', ''), ' (jj)', ''), '(jj)', ''),
      '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS name_key
  FROM appearances WHERE video_url IS NOT NULL AND video_url <> ''),
live AS (SELECT url, bool_or(status = 200) AS live FROM page_snapshot GROUP BY url)
SELECT a.video_url, count(*) AS appearances, count(DISTINCT name_key) AS speakers,
  coalesce(any_value(live.live), false) AS live
FROM a LEFT JOIN live ON live.url = a.video_url GROUP BY a.video_url
