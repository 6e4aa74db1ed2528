-- Employees joined to departments on department number.
SELECT e.dno, e.ename, d.dname FROM employees e JOIN departments d ON e.dno = d.dno
