WITH r AS (SELECT file, line_no, regexp_extract_all(line, '([A-Za-z0-9_]+)="([^"]+)"', 1) AS names, regexp_extract_all(line, '([A-Za-z0-9_]+)="([^"]+)"', 2) AS vals
  FROM dump_lines WHERE regexp_matches(line, '^[\s\x{FEFF}]*<row')),
a AS (SELECT file, line_no, unnest(names) AS name, unnest(vals) AS value, unnest(range(len(names))) AS k FROM r)
SELECT file, line_no, name, arg_max(value, k) AS value FROM a GROUP BY file, line_no, name
