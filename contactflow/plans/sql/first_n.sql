-- The 50 rows with the lowest source_order.
SELECT source_order, name, title, company, video_url FROM appearances ORDER BY source_order LIMIT 50
