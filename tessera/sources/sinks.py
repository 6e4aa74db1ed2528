"""Writers for results: delimited text, key-tab-value text, formatted lines, snapshots.

Text is built with Column expressions and written with ``DataFrame.write.text``, so
the format is exact: no quoting, and a null field is written as an empty field rather
than shifting the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited(columns: Sequence[str | Column], sep: str = ",") -> Column:
    """One text value joining the columns with ``sep``; nulls become empty fields."""
    return F.concat_ws(sep, *[_text(c) for c in columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Store rows as ``sep``-delimited text without quoting."""
    df.select(delimited(df.columns, sep).alias("value")).write.mode(mode).text(path)


def keyed_text(keys: Sequence[str | Column], values: Sequence[str | Column],
               key_sep: str = " ", value_sep: str = " ") -> Column:
    """``key<TAB>value`` text, where several keys or values are joined by spaces."""
    return F.concat(delimited(keys, key_sep), F.lit("\t"), delimited(values, value_sep))


def write_keyed_text(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                     key_sep: str = " ", value_sep: str = " ", mode: str = "overwrite") -> None:
    """Store rows as key, a tab, then the values."""
    df.select(keyed_text(keys, values, key_sep, value_sep).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, template: str, columns: Sequence[str],
                mode: str = "overwrite") -> None:
    """Store one ``format_string(template, *columns)`` line per row, e.g. ``(%s,%s)``."""
    df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value")) \
        .write.mode(mode).text(path)


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Save a typed intermediate table as Parquet and continue from the saved copy."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
