-- Lower-case ASCII visible text of each live page: comments, scripts and styles removed
-- (to the end of the page when unclosed), tags replaced by spaces, the named entities
-- below decoded (&amp; last), folded to ASCII as names are, white space squeezed.
WITH v AS (
  SELECT url, regexp_replace(regexp_replace(html,
      '(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)|<style\b[^>]*>.*?(</style\s*>|$)', ' ', 'g'),
      '(?s)<[/!?]?[A-Za-z][^>]*>|<![^>]*>', ' ', 'g') AS t
  FROM {{_live_pages}}),
e AS (
  SELECT url,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(t,
      '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''),
      '&#39;', ''''), '&#34;', '"'), '&middot;', '·'), '&copy;', '©'), '&reg;', '®'),
      '&trade;', '™'), '&hellip;', '…'), '&ndash;', '–'), '&mdash;', '—'), '&lsquo;', '‘'),
      '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&bull;', '•'), '&eacute;', 'é'),
      '&egrave;', 'è'), '&aacute;', 'á'), '&oacute;', 'ó'), '&uuml;', 'ü'), '&ouml;', 'ö'),
      '&auml;', 'ä'), '&ccedil;', 'ç'), '&ntilde;', 'ñ'), '&amp;', '&') AS decoded
  FROM v),
f AS (
  SELECT url,
    regexp_replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      replace(replace(replace(
        -- letters and symbols with a one-character ASCII spelling
        translate(strip_accents(decoded),
          'ØøÐðĐđŁłĦħıĸĿŀŦŧſ‘’‚‛“”‟′″‹›–‒‐‑•·' || chr(160) || chr(8194) || chr(8195) || chr(8201) || chr(8202) || chr(8239) || chr(12288) || '×÷¿¡',
          'OoDdDdLlHhiqLlTts'''',''"""''"<>----**       x/?!'),
        -- letters and symbols spelled with several characters
        'Æ', 'AE'), 'æ', 'ae'), 'ß', 'ss'), 'Œ', 'OE'), 'œ', 'oe'), 'Þ', 'Th'), 'þ', 'th'),
        'Ĳ', 'IJ'), 'ĳ', 'ij'), 'Ŋ', 'Ng'), 'ŋ', 'ng'), '„', ',,'), '«', '<<'), '»', '>>'),
        '—', '--'), '―', '--'), '…', '...'), '©', '(c)'), '®', '(r)'), '™', '(tm)'), '°', 'deg'),
        '€', 'EUR'), '£', 'PS'),
      '[^\x00-\x7f]', '', 'g') AS folded
  FROM e)
SELECT url, lower(trim(regexp_replace(folded, '[\t\n\x0b\f\r \x1c-\x1f]+', ' ', 'g'))) AS text
FROM f
