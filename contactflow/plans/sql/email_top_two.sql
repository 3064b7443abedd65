-- Two picked addresses per contact with candidates, and all labels tried.
SELECT source_order, email_1, email_2, patterns_tried
FROM {{_email_work}}
WHERE len(cands) > 0
