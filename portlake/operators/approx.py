"""Approximate and sampled summaries of the current records.

These trade a bounded, stated error for a fixed memory footprint per group:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries for
quantiles, both merged map-side by Spark's partial aggregation, so no group's
values are ever gathered in one place.  Sampling decides per record from a
hash of its id, which makes the sample the same on every retry of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.columns import to_int
from portlake.operators.analytics import stay_days


def approx_distinct_travellers_by_port(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL admission numbers per port (HyperLogLog++
    with relative standard deviation ``rsd``)."""
    return (current.groupBy(F.col("i94port").alias("port_code"))
            .agg(F.approx_count_distinct("admnum", rsd).cast("long").alias("est_admissions")))


def approx_stay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay per visa category;
    the rank error is at most n / ``accuracy``."""
    stay = stay_days()
    valid = F.when(F.col("depdate").isNotNull() & F.col("arrdate").isNotNull() & (stay >= 0),
                   stay)
    q = F.percentile_approx(valid, [0.5, 0.9, 0.99], accuracy)
    return (current.groupBy(to_int("i94visa").alias("visa_code"))
            .agg(F.count(valid).alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("visa_code", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_top_routes(current: DataFrame, support: float = 0.005) -> DataFrame:
    """Routes (residence country, port) carrying at least ``support`` of the
    records that name both.

    A route is a pair of short codes, so the number of routes is bounded by the
    code lists, not by the records: counting every route with partial
    aggregation costs one small shuffle and gives exact counts, which satisfy
    any error bound a heavy-hitter sketch would.
    """
    routes = (current.select(to_int("i94res").alias("country_code"),
                             F.col("i94port").alias("port_code"))
              .where(F.col("country_code").isNotNull() & F.col("port_code").isNotNull()))
    counts = routes.groupBy("country_code", "port_code").agg(F.count(F.lit(1)).alias("n"))
    total = routes.agg(F.count(F.lit(1)).alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.lit(support) * F.col("total"))
            .select("country_code", "port_code", F.col("n").cast("long").alias("est_arrivals")))


def stratified_sample_by_port(current: DataFrame, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    """Each record kept independently with probability ``fraction``.

    Keeping every record with the same probability samples every port at that
    rate.  The draw is a hash of (seed, cicid) mapped to [0, 1), so a record's
    fate does not depend on partitioning and re-running a lost task keeps the
    same records.
    """
    u = (F.xxhash64(F.lit(seed), F.col("cicid")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return (current.where(u < F.lit(fraction))
            .select("cicid", F.col("i94port").alias("port_code")))
