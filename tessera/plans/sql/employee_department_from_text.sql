-- Employees with their departments' names, from the staff lines that parse.
WITH l AS (
  SELECT file, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM staff_lines
), p AS (
  SELECT file, f, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS dno
  FROM l WHERE len(f) >= 2 AND f[1] <> ''
)
SELECT e.dno, e.f[1] AS ename, d.f[1] AS dname
FROM p e JOIN p d ON e.dno = d.dno
WHERE starts_with(e.file, 'employees/') AND len(e.f) >= 3 AND e.f[3] <> '' AND starts_with(d.file, 'departments/')
