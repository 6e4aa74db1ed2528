"""Joins and grouped aggregates over plain tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join; a null key matches nothing, repeats multiply.

    Spark picks the strategy: a broadcast hash join when one side is known to be small
    (``spark.sql.autoBroadcastJoinThreshold`` checks the size), otherwise a sort-merge
    join whose skewed partitions adaptive execution splits.
    """
    return left.join(right, on=list(on) if not isinstance(on, str) else on, how="inner")


def group_mean(df: DataFrame, key: str, value: str, alias: str = "mean") -> DataFrame:
    """Arithmetic mean of the non-null values per non-null key (null when all are null).

    ``avg`` aggregates partially before the shuffle, so a hot key costs one partial
    row per input partition, not one row per input row.
    """
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(alias))


def group_count_non_null(df: DataFrame, key: str, column: str, alias: str = "n") -> DataFrame:
    """Per key, the number of rows whose ``column`` is not null; null keys form one group."""
    return df.groupBy(key).agg(F.count(column).alias(alias))


def group_sorted_list(df: DataFrame, key: str, value: str, alias: str,
                      count_alias: str | None = None) -> DataFrame:
    """Per non-null key, all of its values (repeats kept) in ascending order.

    The list is the result itself, so each key's list is as long as its group.
    """
    aggs = [F.sort_array(F.collect_list(value)).alias(alias)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def measure_summary(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Row count, non-null count, sum, min, max and mean of the values per non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(value).alias("n_values"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean"),
        )
    )
