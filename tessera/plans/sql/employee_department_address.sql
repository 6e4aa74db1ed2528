-- The join as (ename, dname, address).
SELECT e.ename, d.dname, e.address FROM employees e JOIN departments d ON e.dno = d.dno
