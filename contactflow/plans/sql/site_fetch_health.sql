-- Per host: requested URLs by outcome, and distinct fetches.
WITH u AS (
  SELECT url, lower(regexp_extract(url, '^[^:/?#]*://([^/?#]*)', 1)) AS host,
    count(DISTINCT attempt) AS fetches,
    arg_min(attempt, (attempt, fetched_at)) FILTER (WHERE status = 200) AS ok_attempt,
    count(*) FILTER (WHERE status = 200) AS n_ok
  FROM page_snapshot GROUP BY url)
SELECT host, count(*) AS urls, count(*) FILTER (WHERE n_ok > 0) AS live_urls,
  count(*) FILTER (WHERE n_ok > 0 AND ok_attempt > 1) AS retried_urls,
  count(*) FILTER (WHERE n_ok = 0) AS failed_urls, sum(fetches) AS fetches
FROM u GROUP BY host
