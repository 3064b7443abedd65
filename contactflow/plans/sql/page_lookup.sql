-- Earliest successful fetch (lowest attempt, then earliest time) per requested URL.
WITH ok AS (
  SELECT url, arg_min(struct_pack(attempt := attempt, final_url := final_url, html := html), (attempt, fetched_at)) AS b
  FROM page_snapshot WHERE status = 200 GROUP BY url),
u AS (SELECT DISTINCT url FROM page_snapshot)
SELECT u.url, ok.b IS NOT NULL AS live, ok.b.attempt AS attempt, ok.b.final_url AS final_url, ok.b.html AS html,
  coalesce(ok.b.html <> '', false) AS has_body
FROM u LEFT JOIN ok USING (url)
