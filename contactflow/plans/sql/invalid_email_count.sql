-- Non-empty guessed addresses tested, and those that are malformed.
WITH m AS (
  SELECT trim(x) AS e FROM {{enriched_contacts}}, unnest([email_1, email_2]) u(x))
SELECT count(*) FILTER (WHERE e IS NOT NULL AND e <> '') AS checked,
  count(*) FILTER (WHERE e IS NOT NULL AND e <> ''
                   AND NOT regexp_full_match(e, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS invalid
FROM m
