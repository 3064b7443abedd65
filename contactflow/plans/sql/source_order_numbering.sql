-- 0-based file-order number of every data line (header and empty lines left out).
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS source_order
FROM speaker_lines
WHERE line_no > (SELECT min(line_no) FROM speaker_lines)
  AND regexp_replace(line, '\r$', '') <> ''
