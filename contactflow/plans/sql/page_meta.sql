-- Video title, description and publish date from the first matching meta tag of each live
-- page; the naming attribute must come before a double-quoted content value in the tag.
SELECT url,
  nullif(regexp_extract(html, '(?i)<meta[^>]+property="og:title"[^>]+content="([^"]+)"', 1), '') AS page_title,
  nullif(regexp_extract(html, '(?i)<meta[^>]+name="description"[^>]+content="([^"]+)"', 1), '') AS description,
  nullif(regexp_extract(html, '(?i)<meta[^>]+itemprop="datePublished"[^>]+content="([^"]+)"', 1), '') AS published
FROM {{_live_pages}}
