-- Rows in and out of each stage of the contact run, and the rows each stage changed.
WITH a AS (SELECT count(*) AS n FROM appearances),
f AS (SELECT count(*) AS n FROM {{title_filter}}),
e AS (SELECT count(*) AS n, count(website) AS w, count(*) FILTER (WHERE verified) AS v, count(email_1) AS m
      FROM {{enriched_contacts}}),
s AS (SELECT count(*) AS n FROM {{tiered_top_n}})
SELECT 'title_filter' AS stage, 1 AS stage_pos, a.n AS rows_in, f.n AS rows_out, 0 AS changed FROM a, f
UNION ALL SELECT 'dedup', 2, f.n, e.n, f.n - e.n FROM f, e
UNION ALL SELECT 'website', 3, e.n, e.n, e.w FROM e
UNION ALL SELECT 'overrides', 4, e.n, e.n, e.v FROM e
UNION ALL SELECT 'emails', 5, e.n, e.n, e.m FROM e
UNION ALL SELECT 'selection', 6, e.n, s.n, 0 FROM e, s
