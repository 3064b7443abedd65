-- Evidence score and label of each appearance with a live video page, from its
-- description first and then its page title.
WITH t AS (
  SELECT a.source_order, a.title, p.description, p.page_title,
    regexp_extract_all(lower(coalesce(p.description, '')), '[a-z0-9]+') AS dt,
    regexp_extract_all(lower(coalesce(p.page_title, '')), '[a-z0-9]+') AS pt
  FROM appearances a JOIN {{page_jsonld}} p ON a.video_url = p.url),
m AS (SELECT * FROM t JOIN {{token_matches}} USING (source_order)),
d AS (
  SELECT *,
    coalesce(description, '') <> '' AS has_desc,
    coalesce(page_title, '') <> '' AS has_title,
    CASE WHEN coalesce(description, '') = '' THEN 0
         WHEN name_in_desc AND company_in_desc
              AND (list_has_any(dt, ['chief', 'cmo', 'cto', 'cfo', 'ceo', 'vp', 'svp', 'evp', 'founder']) OR title_in_desc)
              AND regexp_matches(lower(description), '\bat\b') THEN 90
         WHEN name_in_desc AND (company_in_desc OR title_in_desc) THEN 80
         WHEN company_in_desc AND list_has_any(dt, ['webinar', 'event', 'summit', 'conference', 'keynote']) THEN 70
         WHEN company_in_desc AND list_has_any(dt, ['panel', 'discussion']) THEN 60
         ELSE 0 END AS ds,
    lower(coalesce(title, '')) AS lt
  FROM m),
s AS (
  SELECT *,
    CASE ds WHEN 90 THEN 'Description explicit: name + title + at + company'
            WHEN 80 THEN 'Description: name + (company/title)'
            WHEN 70 THEN 'Branded event: company mentioned'
            WHEN 60 THEN 'Panel mention with company' END AS dl,
    CASE WHEN ds = 90 OR NOT has_title OR ds >= 80 THEN 0
         WHEN name_in_title AND company_in_title THEN 80
         WHEN company_in_title AND list_has_any(pt, ['webinar', 'event', 'summit', 'conference'])
              AND NOT regexp_matches(lt, 'manager|director|analyst|consultant')
              AND regexp_matches(lt, 'chief|cmo|cto|cfo|ceo|vp|svp|evp|founder|co-founder|cofounder') THEN 70
         ELSE 0 END AS ts
  FROM d)
SELECT source_order,
  CAST(CASE WHEN greatest(ds, ts) = 0 THEN 30 ELSE greatest(ds, ts) END AS INTEGER) AS evidence_score,
  CASE WHEN greatest(ds, ts) = 0 THEN 'Insufficient evidence'
       WHEN dl IS NOT NULL THEN dl
       WHEN ts = 80 THEN 'Title: name + company'
       ELSE 'Title: company-branded event' END AS evidence
FROM s
