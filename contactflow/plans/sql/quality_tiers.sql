-- First selection tier of every enriched contact; null without an e-mail.
SELECT source_order, tier FROM {{_scored}}
