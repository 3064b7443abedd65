-- The written calendar date of an ISO date or date-time publish date; other text unchanged.
WITH p AS (SELECT url, published, replace(published, 'Z', '') AS z FROM {{page_jsonld}})
SELECT url,
  CASE WHEN regexp_full_match(z, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}(:?\d{2})?)?)?')
            AND try_cast(left(z, 10) AS DATE) IS NOT NULL
            AND (length(z) = 10 OR try_cast(substr(z, 12, 5) || ':00' AS TIME) IS NOT NULL)
       THEN left(z, 10) ELSE published END AS published_date
FROM p
