-- Wide raw lines with their surplus field folded into the company.
SELECT line_no, name, title, company, video_url
FROM {{raw_contact_load}}
WHERE wide
