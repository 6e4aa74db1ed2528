-- The join as one 'ename dname' value per pair.
SELECT e.ename || ' ' || d.dname AS line FROM employees e JOIN departments d ON e.dno = d.dno
