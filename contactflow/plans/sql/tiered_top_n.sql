-- The first 50 contacts by tier, score (descending) and source_order.
SELECT source_order, name, title, company, website, verified, email_1, email_2, tier, score,
  CAST(pick AS INTEGER) AS rank
FROM {{_scored}}
WHERE pick <= 50
