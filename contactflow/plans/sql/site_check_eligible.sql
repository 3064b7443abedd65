-- Contacts with a name and a website that the review sheet did not verify.
SELECT r.source_order, r.name, r.website
FROM {{resolve_website}} r
JOIN {{override_apply}} o USING (source_order)
WHERE NOT o.verified
  AND trim(coalesce(r.name, '')) <> ''
  AND trim(coalesce(r.website, '')) <> ''
