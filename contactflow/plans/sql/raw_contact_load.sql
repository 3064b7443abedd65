-- Contact rows parsed from the raw upload: up to four fields in order; a wide row keeps
-- fields 1, 2 and 5 and joins its non-blank, non-'nan' fields 3 and 4 into the company.
-- Rows are numbered from 0 in line order.
SELECT row_number() OVER (ORDER BY line_no) - 1 AS source_order, line_no,
  nullif(f[1], '') AS name,
  nullif(f[2], '') AS title,
  CASE WHEN len(f) > 4 THEN nullif(concat_ws(' — ',
         CASE WHEN trim(f[3]) <> '' AND lower(trim(f[3])) <> 'nan' THEN trim(f[3]) END,
         CASE WHEN trim(f[4]) <> '' AND lower(trim(f[4])) <> 'nan' THEN trim(f[4]) END), '')
       ELSE nullif(f[3], '') END AS company,
  nullif(CASE WHEN len(f) > 4 THEN f[5] ELSE f[4] END, '') AS video_url,
  len(f) > 4 AS wide
FROM {{_csv_fields}}
