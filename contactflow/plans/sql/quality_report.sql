-- The quality report as rows: shortlist size against the target of 50, tier counts,
-- missing required columns, shortfall, malformed addresses and domain mismatches.
WITH sel AS (SELECT count(*) AS n FROM {{_scored}} WHERE pick <= 50)
SELECT 'summary' AS section, 'selected' AS metric, n AS value, 'target 50' AS detail FROM sel
UNION ALL
SELECT 'tiers', tier, selected, CAST(NULL AS VARCHAR) FROM {{tier_counts}}
UNION ALL
SELECT 'issues', 'missing_columns', 0, CAST(NULL AS VARCHAR)
UNION ALL
SELECT 'issues', 'shortfall', greatest(50 - n, 0), CAST(NULL AS VARCHAR) FROM sel
UNION ALL
SELECT 'issues', 'invalid_emails', invalid, CAST(NULL AS VARCHAR) FROM {{invalid_email_count}}
UNION ALL
SELECT 'issues', 'domain_mismatches', mismatches, CAST(NULL AS VARCHAR) FROM {{domain_mismatch_count}}
