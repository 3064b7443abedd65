-- Verified contacts in source order, then evidence picks in rank order; the first row
-- per exact name and company is kept, and the first 50 are numbered.
WITH l AS (
  SELECT source_order, name, company, 'Website' AS channel, 1 AS list, source_order AS o
  FROM {{enriched_contacts}} WHERE verified
  UNION ALL
  SELECT source_order, name, company, 'OSINT', 2, rank FROM {{diverse_top_k}}),
f AS (
  SELECT * FROM l
  QUALIFY row_number() OVER (PARTITION BY name, company ORDER BY list, o) = 1)
SELECT source_order, name, company, channel, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY list, o) AS position FROM f)
WHERE position <= 50
