-- Each cleaned company with its appearances, and the website, address domain and preferred
-- patterns that those appearances get.
SELECT w.company, count(*) AS contacts, any_value(w.website) AS website, any_value(w.domain_note) AS domain_note,
  any_value(w.domain_confidence) AS domain_confidence, any_value(w.domain) AS email_domain, any_value(p.patterns) AS patterns
FROM {{_email_work}} w LEFT JOIN email_preferences p ON p.domain = lower(w.domain)
WHERE w.company IS NOT NULL
GROUP BY w.company
