-- Shortlisted contacts per tier, zeros included.
SELECT t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, count(s.source_order) AS selected
FROM (VALUES ('strict', 1), ('A', 2), ('B', 3), ('C', 4), ('fallback', 5)) t(tier, tier_rank)
LEFT JOIN (SELECT * FROM {{_scored}} WHERE pick <= 50) s ON s.tier = t.tier
GROUP BY t.tier, t.tier_rank
