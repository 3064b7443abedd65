-- Every contact with a resolved website, with the address domain (registrable domain of
-- the website, else a short company slug + '.com'), its ordered distinct candidate
-- addresses, the two picks (preferred labels first) and the labels tried.
WITH d AS (
  SELECT r.*, n.first, n.last,
    coalesce(rd.domain,
             CASE WHEN length(regexp_replace(lower(r.company), '[^a-z0-9]', '', 'g')) BETWEEN 3 AND 15
                  THEN regexp_replace(lower(r.company), '[^a-z0-9]', '', 'g') || '.com' END) AS domain
  FROM {{resolve_website}} r
  JOIN {{split_names}} n USING (source_order)
  LEFT JOIN {{registered_domains}} rd ON rd.website = r.website),
p AS (
  SELECT *, regexp_replace(first, '[^a-z0-9]', '', 'g') AS f, regexp_replace(last, '[^a-z0-9]', '', 'g') AS l
  FROM d),
raw AS (
  SELECT *, CASE
      WHEN domain IS NULL OR domain = '' THEN CAST([] AS STRUCT(email VARCHAR, label VARCHAR)[])
      WHEN f <> '' AND l <> '' THEN [
        {'email': f || '.' || l || '@' || domain, 'label': 'first.last@domain'},
        {'email': left(f, 1) || l || '@' || domain, 'label': 'flast@domain'},
        {'email': f || l || '@' || domain, 'label': 'firstlast@domain'},
        {'email': left(f, 1) || '.' || l || '@' || domain, 'label': 'f.last@domain'},
        {'email': f || '_' || l || '@' || domain, 'label': 'first_last@domain'}]
      WHEN l <> '' THEN [{'email': l || '@' || domain, 'label': 'last@domain'}]
      WHEN f <> '' THEN [{'email': f || '@' || domain, 'label': 'first@domain'}]
      ELSE CAST([] AS STRUCT(email VARCHAR, label VARCHAR)[]) END AS raw_cands
  FROM p),
c AS (
  SELECT raw.*, list_filter(raw_cands, lambda x, i:
           list_position(list_transform(raw_cands, lambda y: y.email), x.email) = i) AS cands,
         e.patterns
  FROM raw LEFT JOIN email_preferences e ON e.domain = lower(raw.domain)),
chosen AS (
  SELECT *, list_filter(list_transform(coalesce(patterns, CAST([] AS VARCHAR[])),
           lambda pat: (list_filter(cands, lambda x: x.label = pat))[1].email), lambda e: e IS NOT NULL) AS ch
  FROM c),
picked AS (
  SELECT *, list_concat(ch, list_filter(list_transform(cands, lambda x: x.email), lambda e: NOT list_contains(ch, e))) AS ordered
  FROM chosen)
SELECT source_order, name, title, company, video_url, website, website_source, domain_note, domain_confidence,
  domain, cands, ordered[1] AS email_1, ordered[2] AS email_2,
  CASE WHEN len(cands) > 0 THEN array_to_string(list_transform(cands, lambda x: x.label), ' | ') END AS patterns_tried
FROM picked
