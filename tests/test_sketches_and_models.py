"""Approximate queries stay inside their error bounds, and the models are
checked against brute-force versions or their quality bars."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridflow.operators import analytics
from gridflow.operators.silver import candidate_lines
from gridflow.plans import entrypoints as ep
from gridflow.sources.tables import GridTables


def test_distinct_instants_within_five_percent(spark, sf001):
    t = GridTables(spark, sf001)
    got = ep.run_approx_distinct_instants(spark, sf001)
    exact = candidate_lines(t.raw_readings, t.landed_files).groupBy(
        "feed_code", F.trunc(F.to_date("datetime"), "month").alias("month")
    ).agg(F.count("*").alias("n"), F.countDistinct("datetime").alias("d"))
    j = got.join(exact, ["feed_code", "month"]).collect()
    assert len(j) == exact.count() == got.count()
    assert all(r["n_lines"] == r["n"] for r in j)
    assert all(abs(r["approx_distinct"] - r["d"]) <= 0.05 * r["d"] for r in j)


def test_percentiles_within_rank_bounds(spark, sf001):
    silver = ep.silver_of(spark, sf001)
    got = ep.run_approx_demand_percentiles(spark, sf001).collect()
    vals = (
        silver.where(F.col("demand_mw").isNotNull())
        .groupBy("feed_code", F.trunc(F.to_date("datetime"), "month").alias("month"))
        .agg(F.sort_array(F.collect_list("demand_mw")).alias("v"))
    )
    by = {(r["feed_code"], r["month"]): r["v"] for r in vals.collect()}
    for r in got:
        v = by[(r["feed_code"], r["month"])]
        n = len(v)
        for f, x in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo = min(max(math.floor((f - 0.01) * n), 1), n)
            hi = min(max(math.ceil((f + 0.01) * n), 1), n)
            assert v[lo - 1] <= x <= v[hi - 1]


def test_heavy_feeds_and_sampled_audit(spark, sf001):
    t = GridTables(spark, sf001)
    total = t.raw_readings.count()
    exact = {
        r["f"]: r["n"]
        for r in t.raw_readings.groupBy(F.upper(F.trim("feed_code")).alias("f")).agg(F.count("*").alias("n")).collect()
    }
    got = {r["feed_code"]: r["approx_lines"] for r in ep.run_approx_heavy_feeds(spark, sf001).collect()}
    for f, n in exact.items():
        if n >= 0.05 * total:
            assert abs(got[f] - n) <= 0.01 * total
        if n < 0.04 * total:
            assert f not in got
    audit = ep.run_sampled_quality_audit(spark, sf001).collect()
    assert 0 < sum(r["n_sampled"] for r in audit) < 0.05 * total


def brute_force_kmeans(x: np.ndarray, k: int = 4, rounds: int = 50):
    n = len(x)
    centres = x[[(i * n) // k for i in range(k)]].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(axis=0)
    return assign, np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))


def test_forecast_beats_seasonal_naive(spark, sf001):
    f = ep.run_demand_forecast_model(spark, sf001).toPandas()
    h = ep.run_hourly_resample(spark, sf001).select("feed_code", "hour_start", "avg_demand_mw").toPandas()
    h["hour_start"] = h["hour_start"] + pd.Timedelta(hours=168)
    m = f.merge(h.rename(columns={"avg_demand_mw": "naive"}), on=["feed_code", "hour_start"], how="left")
    ok = m[(m.actual_mw > 0) & m.naive.notna()]
    mape = np.mean(np.abs(ok.predicted_mw - ok.actual_mw) / ok.actual_mw)
    naive = np.mean(np.abs(ok.naive - ok.actual_mw) / ok.actual_mw)
    assert len(ok) > 0 and mape <= naive


def _auc(y, s) -> float:
    y = np.asarray(y, bool)
    r = pd.Series(np.asarray(s, float)).rank().to_numpy()
    n1, n0 = y.sum(), (~y).sum()
    return (r[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_hour_grid_is_not_broadcast(spark):
    """Two readings a year apart span thousands of hours, though they are one row when Spark plans."""
    rows = [("A", f"202{year}-01-01 00:30:00", 5.0, 5.0, 0.0) for year in (3, 4)]
    silver = spark.createDataFrame(rows, "feed_code string, at string, demand_mw double, generation_mw double, load_shedding double")
    silver = silver.withColumn("datetime", F.col("at").cast("timestamp_ntz"))
    hourly = analytics.hourly_resample(silver)
    assert hourly.count() == 365 * 24 + 1
    observed = hourly.where("avg_demand_mw IS NOT NULL")
    assert len(observed.collect()) == 2
    assert "Broadcast" not in observed._jdf.queryExecution().executedPlan().toString()
