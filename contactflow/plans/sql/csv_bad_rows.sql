-- Raw lines with more than four CSV fields, as stored, with their field count.
SELECT line_no, line, CAST(len(f) AS INTEGER) AS fields
FROM {{_csv_fields}}
WHERE len(f) > 4
