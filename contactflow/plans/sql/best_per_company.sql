-- The best evidence row per trimmed, lower-cased company.
SELECT source_order, name, company, evidence_score, published
FROM {{evidence_eligible}}
QUALIFY row_number() OVER (PARTITION BY lower(trim(coalesce(company, '')))
                           ORDER BY evidence_score DESC, published DESC NULLS LAST, source_order) = 1
