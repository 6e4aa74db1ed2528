"""Joins that stay balanced when a few keys cause a large share of the work.

A key is *hot* when it causes more than half of one partition's fair share of the work
(``total / (2 * partitions)``). There can be at most ``2 * partitions`` hot keys, so the
table of hot keys has a proven size bound and is broadcast. Two kinds of join use it:

* Where one side has a row per key (a loop's frontier or ranks), the work is the other
  side's rows. They are spread over several *salts*, and the one row is copied per salt.
* Where a key repeats on both sides, the work is mostly the pairs it makes, which can be
  many although neither side stands out. Both sides are cut into parts, as many as keep
  the copies fewest, and every part of one side meets every part of the other once.

Rows are spread by a hash of other columns, so a retried task puts every row in the same
place again. Cold keys stay whole and join as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(spark: SparkSession, df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``(key, n_salts)`` for the keys of ``df`` heavy enough to split, with their split count.

    ``partitions`` is the partition count the join will use (by default the session's
    shuffle partitions).
    """
    parts = partitions or _partitions(spark)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    threshold = max(1, math.ceil(total / (2 * parts)))
    return counts.filter(F.col("_n") > threshold) \
        .select(key, F.ceil(F.col("_n") / F.lit(threshold)).cast("int").alias("n_salts"))


def salt_rows(df: DataFrame, key: str, hot: DataFrame, spread_by: list[str | Column]) -> DataFrame:
    """Add ``salt``: 0 for cold keys, a hash of ``spread_by`` modulo the key's salts for hot ones."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in spread_by])
    return (
        df.join(F.broadcast(hot), key, "left")
        .withColumn("salt", F.when(F.col("n_salts").isNull(), F.lit(0))
                    .otherwise(F.pmod(h, F.col("n_salts")).cast("int")))
        .drop("n_salts")
    )


def copy_per_salt(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``salt``: one copy of each row per salt of its key (a single copy, salt 0, for cold keys)."""
    return (
        df.join(F.broadcast(hot), key, "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1)))
        .drop("n_salts")
    )


def join_splits(spark: SparkSession, left: DataFrame, right: DataFrame, key: str,
                partitions: int | None = None) -> DataFrame:
    """``(key, n_left, n_right)``: into how many parts each side of a hot key is cut.

    A key's work is the rows it reads from both sides and the pairs it makes of them.
    """
    parts = partitions or _partitions(spark)
    count = F.count(F.lit(1)).cast("double")
    work = left.groupBy(key).agg(count.alias("l")).join(right.groupBy(key).agg(count.alias("r")), key, "full") \
        .select(key, F.coalesce("l", F.lit(0.0)).alias("l"), F.coalesce("r", F.lit(0.0)).alias("r")) \
        .filter(F.col(key).isNotNull()).withColumn("work", F.col("l") + F.col("r") + F.col("l") * F.col("r"))
    total = work.agg(F.sum("work")).first()[0] or 0.0
    threshold = max(1.0, total / (2 * parts))
    # With n_left * n_right fixed, copies are fewest when the parts of both sides are equally long.
    cells = F.ceil(F.col("work") / threshold).cast("double")
    even = F.ceil(F.sqrt(F.col("cells") * F.col("l") / F.greatest("r", F.lit(1.0)))).cast("double")
    n_left = F.greatest(F.lit(1.0), F.least("cells", "l", even))
    return (
        work.filter(F.col("work") > threshold).withColumn("cells", cells).withColumn("n_left", n_left)
        .select(key, F.col("n_left").cast("bigint").alias("n_left"),
                F.ceil(F.col("cells") / F.col("n_left")).cast("bigint").alias("n_right"))
    )


def split_join(left: DataFrame, right: DataFrame, key: str, splits: DataFrame,
               left_by: list[str], right_by: list[str]) -> DataFrame:
    """Inner join on ``key`` with the keys of ``splits`` (see :func:`join_splits`) cut into parts.

    ``left_by`` and ``right_by`` name the columns that spread each side's rows. The result
    keeps ``left_part`` and ``right_part``, which number the parts a pair came from.
    """

    def parted(df: DataFrame, own: str, other: str, spread_by: list[str]) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        last = F.coalesce(F.col(f"n_{other}") - 1, zero)
        return (
            df.join(F.broadcast(splits), key, "left")
            .withColumn(f"{own}_part", F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col(f"n_{own}")), zero))
            .withColumn(f"{other}_part", F.explode(F.sequence(zero, last)))
            .drop("n_left", "n_right")
        )

    return parted(left, "left", "right", left_by) \
        .join(parted(right, "right", "left", right_by), [key, "left_part", "right_part"])
