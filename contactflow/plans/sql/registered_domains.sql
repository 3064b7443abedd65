-- Registrable domain of each distinct resolved website: the label before the longest
-- public suffix that ends the host on a dot; else the authority without 'www.'.
WITH w AS (
  SELECT DISTINCT website, regexp_extract(website, '^[^:/?#]*://([^/?#]*)', 1) AS auth
  FROM {{resolve_website}} WHERE website IS NOT NULL),
h AS (SELECT website, auth, lower(regexp_replace(regexp_replace(auth, '^.*@', ''), ':[0-9]*$', '')) AS host FROM w),
m AS (
  SELECT h.website, arg_max(p.suffix, length(p.suffix)) AS suffix
  FROM h JOIN public_suffixes p ON h.host = p.suffix OR ends_with(h.host, '.' || p.suffix)
  GROUP BY h.website)
SELECT h.website,
  CASE WHEN m.suffix IS NOT NULL AND h.host <> m.suffix
       THEN list_last(string_split(left(h.host, length(h.host) - length(m.suffix) - 1), '.')) || '.' || m.suffix
       ELSE nullif(replace(h.auth, 'www.', ''), '') END AS domain
FROM h LEFT JOIN m USING (website)
