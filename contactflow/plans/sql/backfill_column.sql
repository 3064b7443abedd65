-- Senior contacts with the video link of their earliest appearance (same exact name and
-- company, null equal to null) that has one.
SELECT s.source_order, s.name, s.company, v.video_url
FROM {{senior_contacts}} s
LEFT JOIN (
  SELECT name, company, arg_min(video_url, source_order) AS video_url
  FROM appearances WHERE video_url IS NOT NULL
  GROUP BY name, company) v
  ON s.name IS NOT DISTINCT FROM v.name AND s.company IS NOT DISTINCT FROM v.company
