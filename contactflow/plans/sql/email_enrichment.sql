-- Every contact with a resolved website, two guessed addresses and a confidence label.
SELECT source_order, name, title, company, website, website_source, email_1, email_2,
  CASE WHEN strpos(email_1, 'first.last') > 0 THEN 'high' WHEN email_1 IS NOT NULL THEN 'medium' ELSE 'low' END
    AS email_confidence
FROM {{_email_work}}
