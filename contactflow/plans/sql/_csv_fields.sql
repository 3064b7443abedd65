-- Data lines of the upload (header and empty lines left out) with their CSV fields,
-- read character by character: 0 = field start, 1 = bare field, 2 = inside quotes,
-- 3 = a quote seen inside quotes (a second one is an escaped quote).
WITH body AS (
  SELECT line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM speaker_lines
  WHERE line_no > (SELECT min(line_no) FROM speaker_lines)),
scanned AS (
  SELECT line_no, line,
    list_reduce(string_split(t, ''), lambda a, c:
      CASE
        WHEN a.s = 2 AND c = '"' THEN {'s': 3, 'cur': a.cur, 'f': a.f}
        WHEN a.s = 2 THEN {'s': 2, 'cur': a.cur || c, 'f': a.f}
        WHEN a.s = 3 AND c = '"' THEN {'s': 2, 'cur': a.cur || '"', 'f': a.f}
        WHEN c = ',' THEN {'s': 0, 'cur': '', 'f': list_append(a.f, a.cur)}
        WHEN a.s = 0 AND c = '"' THEN {'s': 2, 'cur': a.cur, 'f': a.f}
        ELSE {'s': 1, 'cur': a.cur || c, 'f': a.f}
      END,
      {'s': 0, 'cur': '', 'f': []::VARCHAR[]}) AS r
  FROM body WHERE t <> '')
SELECT line_no, line, list_append(r.f, r.cur) AS f FROM scanned
