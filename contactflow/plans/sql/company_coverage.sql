-- Per cleaned company: senior contacts, and how many got a website, verification and an address.
SELECT company, count(*) AS contacts, count(website) AS with_website,
  count(*) FILTER (WHERE verified) AS verified, count(email_1) AS with_email, min(domain_note) AS note
FROM {{enriched_contacts}}
GROUP BY company
