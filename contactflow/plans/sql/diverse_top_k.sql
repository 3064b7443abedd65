-- The best 15 evidence picks, at most one per company, ranked.
SELECT *, CAST(row_number() OVER (ORDER BY evidence_score DESC, published DESC NULLS LAST, source_order) AS INTEGER) AS rank
FROM {{best_per_company}}
QUALIFY rank <= 15
