-- Enriched contacts the 50-place shortlist did not choose.
SELECT source_order, tier, score FROM {{_scored}} WHERE pick IS NULL OR pick > 50
