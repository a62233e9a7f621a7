"""Storing the warehouse: round trips, checks and month reloads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from portlake.plans import reports
from portlake.plans.inputs import Inputs
from portlake.sources.files import read_csv


def test_refresh_month_counts_distinct_rows(spark, sf_tiny):
    got = {(r.year, r.month): r.rows for r in reports.refresh_month(spark, sf_tiny).collect()}
    raw = Inputs(spark, sf_tiny).arrivals.distinct()
    want = {(int(r.y), int(r.m)): r.n for r in
            raw.groupBy(F.col("i94yr").alias("y"), F.col("i94mon").alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
