-- First row per exact name and company (null equals null).
SELECT source_order, name, title, company, video_url
FROM appearances
QUALIFY row_number() OVER (PARTITION BY name, company ORDER BY source_order) = 1
