-- Whether each visited page of a contact's website names the contact: 'first last',
-- 'last, first', or a surname longer than four letters occurring one to five times.
WITH c AS (
  SELECT r.source_order, r.website, n.first, n.last
  FROM {{resolve_website}} r JOIN {{split_names}} n USING (source_order)
  WHERE r.website IS NOT NULL),
v AS (
  SELECT DISTINCT v.website, v.url, t.text FROM {{visit_budget}} v LEFT JOIN {{page_text}} t USING (url))
SELECT c.source_order, v.url,
  coalesce(v.text <> '' AND (
    (c.first <> '' AND c.last <> '' AND (strpos(v.text, c.first || ' ' || c.last) > 0
                                         OR strpos(v.text, c.last || ', ' || c.first) > 0))
    OR (length(c.last) > 4
        AND (length(v.text) - length(replace(v.text, c.last, ''))) // greatest(length(c.last), 1) BETWEEN 1 AND 5)), false)
    AS mentioned
FROM c JOIN v USING (website)
