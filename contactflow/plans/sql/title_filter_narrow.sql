-- The narrow substring seniority test used for video evidence.
WITH t AS (SELECT source_order, title, lower(coalesce(title, '')) AS t FROM appearances)
SELECT source_order, title,
  NOT (strpos(t, 'manager') > 0 OR strpos(t, 'director') > 0 OR strpos(t, 'analyst') > 0 OR strpos(t, 'consultant') > 0)
  AND (strpos(t, 'chief') > 0 OR strpos(t, 'cmo') > 0 OR strpos(t, 'cto') > 0 OR strpos(t, 'cfo') > 0
       OR strpos(t, 'ceo') > 0 OR strpos(t, 'vp') > 0 OR strpos(t, 'svp') > 0 OR strpos(t, 'evp') > 0
       OR strpos(t, 'founder') > 0 OR strpos(t, 'co-founder') > 0 OR strpos(t, 'cofounder') > 0) AS senior_narrow
FROM t
