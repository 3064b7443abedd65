-- One row per contact and distinct candidate address, in candidate order.
SELECT source_order, CAST(i AS INTEGER) AS pos, cands[i].email AS email, cands[i].label AS label
FROM (SELECT source_order, cands, unnest(range(1, len(cands) + 1)) AS i FROM {{_email_work}} WHERE len(cands) > 0)
