"""Approximate summaries built on Spark's mergeable sketches.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a Greenwald-Khanna
quantile summary; both are merged partially before the shuffle, so their memory per
group is fixed by the accuracy, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators.degrees import out_degrees

# Relative standard deviation of the distinct counts: 0.5% keeps a 2% error bound at
# four standard deviations.
DISTINCT_RSD = 0.005


def approx_distinct_vertices(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(n_vertices)``: estimated distinct non-null ids over src and dst."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_vertices"))


def approx_daily_distinct_sources(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(day, n_sources)``: estimated distinct sources per UTC day."""
    return (
        edges.filter(F.col("src").isNotNull())
        .groupBy(utc_day(F.col("seen_at")).alias("day"))
        .agg(F.approx_count_distinct("src", rsd).cast("double").alias("n_sources"))
    )


def approx_degree_quantiles(edges: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """``(q, degree)``: approximate quantiles of the out-degrees, rank error about n/accuracy."""
    degrees = out_degrees(edges)
    values = degrees.agg(F.percentile_approx("degree", list(qs), accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                               F.col("v").alias("degree"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.degree").cast("double").alias("degree"))


def top_sources(edges: DataFrame, k: int = 100) -> DataFrame:
    """``(src, n_edges)``: the ``k`` sources with the most edge rows.

    Counts are exact (a partially aggregated count per source) and the top k is taken
    per partition and merged, so no more than k rows per partition reach the final step.
    Ties at the cut go to the smaller id.
    """
    return (
        out_degrees(edges)
        .orderBy(F.col("degree").desc(), F.col("src").asc())
        .limit(k)
        .select("src", F.col("degree").alias("n_edges"))
    )


def approx_group_median(df: DataFrame, key: str = "key", value: str = "value",
                        accuracy: int = 1_000) -> DataFrame:
    """``(key, median)``: approximate median of the non-null values per non-null key."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias("median"))
    )


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeatable by ``seed``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


#: Log2 of the buckets of a stored sketch: its estimates have a standard error of about 0.6%.
STORED_SKETCH_SIZE = 15


def source_sketches(edges: DataFrame) -> DataFrame:
    """``(day, sketch)``: a mergeable summary of the distinct sources of each UTC day."""
    return edges.filter(F.col("src").isNotNull()).groupBy(utc_day(F.col("seen_at")).alias("day")) \
        .agg(F.hll_sketch_agg("src", STORED_SKETCH_SIZE).alias("sketch"))


def distinct_in_last_days(sketches: DataFrame, periods: Sequence[int]) -> DataFrame:
    """``(day, n_<k>_days, ...)``: estimated distinct values in the last ``k`` days, for every calendar day.

    Each of the ``periods`` ends with the day itself. Days without a sketch between the
    first and the last one get a row too.
    """
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    # A day's sketch goes to each of the days whose longest period it belongs to.
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("later")
    spread = sketches.select(F.col("day").alias("of"), "sketch", later).withColumn("day", F.date_add("of", F.col("later")))
    merged = spread.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < k, F.col("sketch")))).cast("double").alias(f"n_{k}_days")
        for k in periods])
    return days.join(merged, "day", "left").fillna(0.0)
