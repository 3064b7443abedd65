-- Each enriched contact tagged as verified or unverified.
SELECT source_order, CASE WHEN verified THEN 'verified' ELSE 'unverified' END AS part
FROM {{enriched_contacts}}
