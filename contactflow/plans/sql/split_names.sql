-- Lower-case ASCII first and last name of every contact. The name is folded to ASCII
-- (accents stripped; the letters and symbols below spelled out; anything else non-ASCII
-- dropped), quoted nicknames, generational suffixes followed by a word boundary and
-- parenthesised parts are deleted, and the rest is split on white space.
WITH folded AS (
  SELECT source_order, name,
    regexp_replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      replace(replace(replace(
        -- letters and symbols with a one-character ASCII spelling
        translate(strip_accents(name),
          'ØøÐðĐđŁłĦħıĸĿŀŦŧſ‘’‚‛“”‟′″‹›–‒‐‑•·' || chr(160) || chr(8194) || chr(8195) || chr(8201) || chr(8202) || chr(8239) || chr(12288) || '×÷¿¡',
          'OoDdDdLlHhiqLlTts'''',''"""''"<>----**       x/?!'),
        -- letters and symbols spelled with several characters
        'Æ', 'AE'), 'æ', 'ae'), 'ß', 'ss'), 'Œ', 'OE'), 'œ', 'oe'), 'Þ', 'Th'), 'þ', 'th'),
        'Ĳ', 'IJ'), 'ĳ', 'ij'), 'Ŋ', 'Ng'), 'ŋ', 'ng'), '„', ',,'), '«', '<<'), '»', '>>'),
        '—', '--'), '―', '--'), '…', '...'), '©', '(c)'), '®', '(r)'), '™', '(tm)'), '°', 'deg'),
        '€', 'EUR'), '£', 'PS'),
      '[^\x00-\x7f]', '', 'g') AS f
  FROM appearances),
trimmed AS (
  SELECT source_order, name,
    regexp_replace(f, '^[\t\n\x0b\f\r \x1c-\x1f]+|[\t\n\x0b\f\r \x1c-\x1f]+$', '', 'g') AS f
  FROM folded),
-- Pieces between quote marks: every second one is inside a pair; a mark left over stays.
pieces AS (
  SELECT source_order, name, f, regexp_split_to_array(f, '[''"]') AS p FROM trimmed),
unquoted AS (
  SELECT source_order, name,
    array_to_string(list_filter(p, lambda x, i: i % 2 = 1), '') ||
      CASE WHEN len(p) % 2 = 0 THEN right(f, length(p[-1]) + 1) ELSE '' END AS u
  FROM pieces),
stripped AS MATERIALIZED (
  SELECT source_order, name,
    regexp_replace(
      regexp_replace(u, '(?i)\b(' || replace(array_to_string(['Jr.', 'Sr.', 'II', 'III', 'IV'], '|'), '.', '\.') || ')\b', '', 'g'),
      '\([^)]*\)', '', 'g') AS s
  FROM unquoted),
toks AS MATERIALIZED (
  SELECT source_order, name,
    list_filter(regexp_split_to_array(s, '[\t\n\x0b\f\r \x1c-\x1f]+'), lambda t: t <> '') AS t
  FROM stripped)
SELECT source_order, name,
  coalesce(lower(t[1]), '') AS first,
  CASE WHEN len(t) >= 2 THEN lower(t[-1]) ELSE '' END AS last
FROM toks
