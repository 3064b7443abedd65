-- All verified contacts in source order, then the evidence picks in rank order.
WITH v AS (
  SELECT source_order, name, company, verification_source AS channel, '100%' AS confidence_pct,
    CAST(NULL AS INTEGER) AS evidence_score, row_number() OVER (ORDER BY source_order) AS pos
  FROM {{enriched_contacts}} WHERE verified),
n AS (SELECT count(*) AS c FROM v)
SELECT source_order, name, company, channel, confidence_pct, evidence_score, CAST(pos AS INTEGER) AS position FROM v
UNION ALL
SELECT k.source_order, k.name, k.company, 'YouTube', CAST(k.evidence_score AS VARCHAR) || '%', k.evidence_score,
  CAST(n.c + k.rank AS INTEGER)
FROM {{diverse_top_k}} k, n
