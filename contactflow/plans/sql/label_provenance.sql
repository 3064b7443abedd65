-- Verified contacts (channel: their verification source, 100%) and evidence picks
-- (channel YouTube, their evidence label and score as a percentage).
SELECT source_order, verification_source AS channel, CAST(NULL AS VARCHAR) AS evidence, '100%' AS confidence_pct
FROM {{enriched_contacts}} WHERE verified
UNION ALL
SELECT k.source_order, 'YouTube', v.evidence, CAST(k.evidence_score AS VARCHAR) || '%'
FROM {{diverse_top_k}} k JOIN {{video_evidence}} v USING (source_order)
