-- Name, domain, picks and labels tried for every contact that got an address.
SELECT source_order, name, domain, email_1, email_2, patterns_tried
FROM {{_email_work}}
WHERE email_1 IS NOT NULL OR email_2 IS NOT NULL
