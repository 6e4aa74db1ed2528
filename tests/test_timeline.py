"""Periods answered from stored summaries, and time joins whose keys never rest."""

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F
from tessera.operators.sketches import distinct_in_last_days, source_sketches
from tessera.plans import incremental


def test_estimates_of_every_period_are_close(spark, data_root, scratch):
    tables = str(data_root / "sf0.01")
    got = {r.day: (r.n_7_days, r.n_28_days) for r in incremental.rolling_active_sources(spark, tables, scratch).collect()}
    edges = duckdb.sql(f"SELECT src, seen_at::date d FROM '{tables}/graph_edges.parquet' WHERE src IS NOT NULL").fetchall()
    days = sorted({d for _, d in edges})
    assert sorted(got) == [days[0] + dt.timedelta(days=k) for k in range((days[-1] - days[0]).days + 1)]
    for day, estimates in got.items():
        for estimate, length in zip(estimates, (7, 28)):
            exact = len({s for s, d in edges if day - dt.timedelta(days=length) < d <= day})
            assert abs(estimate - exact) <= 0.03 * exact
    # A second run answers from the summaries, without the edges.
    again = incremental.rolling_active_sources(spark, f"{scratch}/nowhere", scratch)
    assert {r.day: (r.n_7_days, r.n_28_days) for r in again.collect()} == got


def test_late_rows_join_the_summary_of_their_day(spark, scratch):
    def edges(*rows):
        return spark.createDataFrame(rows, "src long, day string").select("src", F.to_timestamp("day").alias("seen_at"))

    table = incremental.daily_source_sketches(spark, scratch)
    table.merge(source_sketches(edges((1, "2026-01-01 05:00:00"), (2, "2026-01-04 05:00:00"))), "first")
    table.merge(source_sketches(edges((3, "2026-01-01 23:59:59"), (2, "2026-01-01 01:00:00"), (None, "2026-01-09 01:00:00"))), "late")
    got = distinct_in_last_days(table.read(), (1, 3, 30)).orderBy("day").collect()
    assert [tuple(map(round, r[1:])) for r in got] == [(3, 3, 3), (0, 3, 3), (0, 3, 3), (1, 1, 3)]
