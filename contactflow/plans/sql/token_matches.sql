-- For each appearance with a live video page: whether all its name and company tokens,
-- and any of its title tokens, occur among the tokens of the page description and title.
WITH j AS (
  SELECT a.source_order,
    regexp_extract_all(lower(coalesce(a.name, '')), '[a-z0-9]+') AS nt,
    regexp_extract_all(lower(coalesce(a.company, '')), '[a-z0-9]+') AS ct,
    regexp_extract_all(lower(coalesce(a.title, '')), '[a-z0-9]+') AS tt,
    regexp_extract_all(lower(coalesce(p.description, '')), '[a-z0-9]+') AS dt,
    regexp_extract_all(lower(coalesce(p.page_title, '')), '[a-z0-9]+') AS pt
  FROM appearances a JOIN {{page_jsonld}} p ON a.video_url = p.url)
SELECT source_order,
  list_bool_and(list_transform(nt, lambda t: list_contains(dt, t))) IS NOT FALSE AS name_in_desc,
  list_bool_and(list_transform(ct, lambda t: list_contains(dt, t))) IS NOT FALSE AS company_in_desc,
  coalesce(list_bool_or(list_transform(tt, lambda t: list_contains(dt, t))), false) AS title_in_desc,
  list_bool_and(list_transform(nt, lambda t: list_contains(pt, t))) IS NOT FALSE AS name_in_title,
  list_bool_and(list_transform(ct, lambda t: list_contains(pt, t))) IS NOT FALSE AS company_in_title,
  coalesce(list_bool_or(list_transform(tt, lambda t: list_contains(pt, t))), false) AS title_in_title
FROM j
