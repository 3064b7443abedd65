-- Pairs of company spellings (trimmed, lower-cased) that share at least three fifths of all
-- the words that either has; words are runs of letters and decimal digits.
WITH spelled AS (
  SELECT lower(regexp_replace(company, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS spelling, count(*) AS contacts
  FROM appearances WHERE company IS NOT NULL GROUP BY 1),
words AS (
  SELECT spelling, contacts, list_distinct(regexp_extract_all(spelling, '[\p{L}\p{Nd}]+')) AS words FROM spelled),
each AS (SELECT spelling, contacts, len(words) AS size, unnest(words) AS word FROM words),
shared AS (
  SELECT a.spelling AS company_a, b.spelling AS company_b, a.size + b.size AS both_sizes, count(*) AS n,
    any_value(a.contacts) AS contacts_a, any_value(b.contacts) AS contacts_b
  FROM each a JOIN each b ON a.word = b.word AND a.spelling < b.spelling
  GROUP BY ALL)
SELECT company_a, company_b, n / (both_sizes - n) AS similarity, contacts_a, contacts_b
FROM shared WHERE n / (both_sizes - n) >= 0.6
