"""Jobs over the employee, department and measure tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as rel
from tessera.operators import sketches
from tessera.plans import inputs
from tessera.sources.tables import read_table
from tessera.sources.text import accepted


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp = read_table(spark, tables_dir, "employees").select("ename", "dno", "address")
    dep = read_table(spark, tables_dir, "departments").select("dname", "dno")
    return rel.equi_join(emp, dep, "dno")


def employee_department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the name of each department sharing its number."""
    return _joined(spark, tables_dir).select("dno", "ename", "dname")


def employee_department_from_text(spark: SparkSession, tables_dir: str, employee_files: inputs.Files = None,
                                  department_files: inputs.Files = None) -> DataFrame:
    """The join run on the raw staff files; lines that do not parse are left out."""
    employees = accepted(inputs.parsed_employees(spark, tables_dir, employee_files), "dno", "ename")
    departments = accepted(inputs.parsed_departments(spark, tables_dir, department_files), "dno", "dname")
    return rel.equi_join(employees.select("dno", "ename"), departments.select("dno", "dname"), "dno") \
        .select("dno", "ename", "dname")


def employee_department_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join as one ``ename dname`` text value per matched pair."""
    return _joined(spark, tables_dir).select(F.concat_ws(" ", "ename", "dname").alias("line"))


def employee_department_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join as ``(ename, dname, address)``."""
    return _joined(spark, tables_dir).select("ename", "dname", "address")


def employees_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department number, its employees' names in binary order."""
    emp = read_table(spark, tables_dir, "employees").select("dno", "ename")
    return rel.group_sorted_list(emp, "dno", "ename", "enames", count_alias="n_employees")


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measures").select("key", "value")


def grouped_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-null values per non-null key."""
    return rel.group_mean(_measures(spark, tables_dir), "key", "value")


def grouped_non_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null values per key, null keys forming one group."""
    return rel.group_count_non_null(_measures(spark, tables_dir), "key", "value")


def measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, sum, min, max and mean of the values per non-null key."""
    return rel.measure_summary(_measures(spark, tables_dir))


def approx_measure_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of the values per key."""
    return sketches.approx_group_median(_measures(spark, tables_dir))
