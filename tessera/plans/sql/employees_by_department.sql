-- Per department number, its employees' names in binary order.
SELECT dno, CAST(count(*) AS BIGINT) AS n_employees, list_sort(list(ename)) AS enames
FROM employees WHERE dno IS NOT NULL GROUP BY dno
