-- Score from 0 to 10 of every enriched contact.
SELECT source_order, score FROM {{_scored}}
