"""Profiles, stored tables and late files on small rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from portlake import schemas
from portlake.operators import analytics, quality
from portlake.operators.lookups import left_join
from portlake.plans.inputs import Inputs
from portlake.storage import fresh_dir
from portlake.streaming import arrivals as streams


def test_quartiles(spark):
    table = spark.createDataFrame([(4.0, None), (1.0, None), (3.0, None), (2.0, None), (float("nan"), None)], "a double, b double")
    found = {r.column_name: r for r in quality.describe_numeric(table.repartition(4)).collect()}
    assert (found["a"].q1, found["a"].median, found["a"].q3, found["a"].n) == (1.75, 2.5, 3.25, 4)
    assert found["b"].n == 0 and found["b"].median is None


def test_profile_of_no_rows(spark):
    found = quality.null_profile(spark.createDataFrame([], "a double, b string")).collect()
    assert [(r.rows, r.null_fraction) for r in found] == [(0, None)] * 2


def test_files_that_land_late_are_kept(spark, sf_tiny):
    arrivals = Inputs(spark, sf_tiny).arrivals
    landing, out, checkpoint = (fresh_dir(spark, n) for n in ("landing", "distinct", "checkpoint"))
    for month in (12, 11, 1):
        (arrivals.where(F.col("i94mon") == month).select(*schemas.ARRIVALS.fieldNames())
         .coalesce(1).write.mode("append").parquet(landing))
        streams.start_dedup(streams.arrival_stream(spark, landing), out, checkpoint).awaitTermination()
    expected = arrivals.where(F.col("i94mon").isin(12, 11, 1)).select("cicid", "source_file").distinct()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))


def test_left_join_keeps_rows_without_a_match(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), ("c", "w")], "key string, v string")
    found = left_join(left, right, "k", "key").collect()
    assert sorted(map(tuple, found), key=str) == [("a", 1, "a", "x"), ("a", 1, "a", "y"), ("b", 2, None, None), (None, 3, None, None)]


def test_age_and_visa(spark):
    nan = float("nan")
    current = spark.createDataFrame([(1.0, 34.0), (1.0, 39.9), (1.0, -1.0), (1.0, 95.0), (None, 5.0), (nan, nan), (7.0, 0.0)],
                                    "i94visa double, i94bir double")
    visas = spark.createDataFrame([(1, "Business")], "code int, visa string")
    found = {tuple(r) for r in analytics.arrivals_by_age_and_visa(current, visas).collect()}
    assert found == {(1, "30-39", "Business", 2, 0.5), (1, "unknown", "Business", 1, 0.25), (1, "90+", "Business", 1, 0.25),
                     (None, "0-9", None, 1, 0.5), (None, "unknown", None, 1, 0.5), (7, "0-9", None, 1, 1.0)}
