"""Cheap monitoring queries: sketches and samples instead of exact scans.

- Distinct instants per feed and month use HyperLogLog++
  (``approx_count_distinct``), whose buffers merge map-side.
- Demand percentiles use ``percentile_approx`` (a mergeable quantile summary).
- The quality audit classifies a Bernoulli sample of the raw lines; the sample
  is drawn before any join, so only that fraction is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.expressions import month_of, normalize_feed_code
from gridflow.operators.silver import BAD_DATETIME, BAD_FILE, FIELD_COUNT, candidate_lines, classify_lines

# Relative standard deviation of the distinct-count sketch. 0.5% means 64k
# registers (64 KB per group buffer): small groups are counted almost exactly
# by linear counting, and large ones stay well inside a 5% error.
DISTINCT_RSD = 0.005

# Accuracy of the percentile summary: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10000


def approx_distinct_instants(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Exact line counts and approximate distinct instants per feed and month,
    over usable lines with a readable instant, repeats included."""
    lines = candidate_lines(raw, landed)
    return lines.groupBy("feed_code", month_of("datetime").alias("month")).agg(
        F.count("*").alias("n_lines"),
        F.approx_count_distinct("datetime", DISTINCT_RSD).alias("approx_distinct"),
    )


def approx_demand_percentiles(silver: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of demand per feed and month."""
    q = F.percentile_approx("demand_mw", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = silver.where(F.col("demand_mw").isNotNull()).groupBy(
        "feed_code", month_of("datetime").alias("month")
    ).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(
        "feed_code", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_feeds(raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Feeds that send at least ``min_share`` of all reading lines.

    The feed-code space is small, so a grouped count with map-side partial
    aggregation ships one row per feed and task; its counts are exact, which
    is within any approximation bound, and the share threshold is applied to
    them directly.
    """
    per_feed = raw.groupBy(normalize_feed_code("feed_code").alias("feed_code")).agg(
        F.count("*").alias("approx_lines")
    )
    # One row per feed code: the total over them is a small single-group sum.
    with_total = per_feed.withColumn("_total", F.sum("approx_lines").over(Window.partitionBy()))
    return with_total.where(F.col("approx_lines") >= F.lit(min_share) * F.col("_total")).select(
        "feed_code", "approx_lines"
    )


def sampled_quality_audit(raw: DataFrame, landed: DataFrame, fraction: float = 0.02, seed: int = 17) -> DataFrame:
    """Estimated share of unusable or unreadable lines per feed, from a
    Bernoulli sample that keeps each raw line with probability ``fraction``."""
    sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    c = classify_lines(sample, landed)
    bad = F.col("reason").isin(BAD_FILE, FIELD_COUNT, BAD_DATETIME)
    return c.groupBy("feed_code").agg(
        F.count("*").alias("n_sampled"),
        (F.count_if(bad) / F.count("*")).alias("est_bad_share"),
    )


# Reference SQL (DuckDB dialect) for the heavy feeds: exact line counts of the
# feeds that send at least 5% of all lines.
APPROX_HEAVY_FEEDS_SQL = r"""
SELECT feed_code, approx_lines FROM (
  SELECT upper(regexp_replace(feed_code, '^\s+|\s+$', '', 'g')) AS feed_code, CAST(count(*) AS BIGINT) AS approx_lines,
    sum(count(*)) OVER () AS total
  FROM raw_readings GROUP BY 1)
WHERE approx_lines >= 0.05 * total
"""
