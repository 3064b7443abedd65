-- Number of contact fields that are neither null nor empty.
SELECT source_order,
  CAST((CASE WHEN coalesce(name, '') <> '' THEN 1 ELSE 0 END
      + CASE WHEN coalesce(title, '') <> '' THEN 1 ELSE 0 END
      + CASE WHEN coalesce(company, '') <> '' THEN 1 ELSE 0 END
      + CASE WHEN coalesce(video_url, '') <> '' THEN 1 ELSE 0 END) AS INTEGER) AS filled
FROM appearances
