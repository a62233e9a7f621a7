"""Arrivals over time: daily and monthly series per port or state, rankings,
rolling totals, anomalies, overstays and late filings.

Every series is built from counts, never from rows: the records are first
reduced to one row per (key, day) or (key, month) with partial aggregation,
and the windows then run over those counts.  A window partition holds one
port's or state's days, which is bounded by the calendar (a few hundred days
per year), not by the number of arrivals, so a port carrying a tenth of all
traffic costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.columns import mmddyyyy_date, sas_date, to_int
from portlake.operators.lookups import code_lookup


def daily_arrivals_by_port(current: DataFrame) -> DataFrame:
    """Records per port and arrival day (late records on their own day)."""
    return (current.groupBy(F.col("i94port").alias("port_code"),
                            sas_date("arrdate").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def complete_daily_series(daily: DataFrame, key: str = "port_code",
                          date_col: str = "arrival_date") -> DataFrame:
    """Every calendar day from each key's first to last day, with 0 arrivals on
    days without records.  Calendars are generated per key from its first and
    last day, then joined with the counts on (key, day)."""
    bounds = daily.groupBy(key).agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    calendar = bounds.select(key, F.explode(F.sequence("first", "last")).alias("day"))
    counts = daily.select(F.col(key).alias("_k"), F.col(date_col).alias("_d"), "arrivals")
    joined = calendar.join(counts, F.col(key).eqNullSafe(F.col("_k")) & (F.col("day") == F.col("_d")),
                           "left")
    return joined.select(key, "day", F.coalesce("arrivals", F.lit(0)).cast("long")
                         .alias("arrivals"))


def rolling_7day_arrivals_by_port(current: DataFrame) -> DataFrame:
    """Per port and day of its span: that day's arrivals and the total over it
    and the six days before."""
    series = complete_daily_series(daily_arrivals_by_port(current))
    w = Window.partitionBy("port_code").orderBy("day").rowsBetween(-6, 0)
    return series.withColumn("rolling_7d", F.sum("arrivals").over(w).cast("long"))


def daily_count_anomalies(series: DataFrame, baseline_days: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Port days whose arrivals lie more than ``threshold`` sample deviations from
    the mean of the ``baseline_days`` days before them (days without records
    count 0).  Days with fewer earlier days, or a flat baseline, are not
    flagged."""
    w = (Window.partitionBy("port_code").orderBy("day")
         .rowsBetween(-baseline_days, -1))
    stats = series.select(
        "port_code", "day", "arrivals",
        F.count("arrivals").over(w).alias("_n"),
        F.avg("arrivals").over(w).alias("base_mean"),
        F.stddev_samp("arrivals").over(w).alias("_sd"))
    z = F.when(F.col("_sd") != 0, (F.col("arrivals") - F.col("base_mean")) / F.col("_sd"))
    return (stats.where(F.col("_n") == baseline_days)
            .withColumn("z", z)
            .where(F.abs("z") > threshold)
            .select("port_code", "day", "arrivals", "base_mean", "z"))


def month_over_month_by_state(current: DataFrame) -> DataFrame:
    """Monthly records per state for months 1 to 12 (0 where none), with the
    change from the month before."""
    counts = (current.groupBy(F.col("i94addr").alias("state_code"),
                              to_int("i94mon").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    states = counts.select("state_code").distinct()
    months = states.select("state_code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    full = months.join(counts.withColumnRenamed("state_code", "_s"),
                       F.col("state_code").eqNullSafe(F.col("_s")) & (F.col("m") == F.col("month")),
                       "left")
    w = Window.partitionBy("state_code").orderBy("month")
    arrivals = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    out = full.select("state_code", F.col("m").cast("int").alias("month"),
                      arrivals.alias("arrivals"))
    prev = F.lag("arrivals").over(w)
    out = out.withColumn("prev_arrivals", prev)
    change = F.col("arrivals") - F.col("prev_arrivals")
    return out.select("state_code", "month", "arrivals", "prev_arrivals",
                      change.cast("long").alias("change"),
                      F.when(F.col("prev_arrivals") != 0,
                             change / F.col("prev_arrivals")).alias("pct_change"))


def state_month_ranking(current: DataFrame, state: DataFrame) -> DataFrame:
    """Dense rank of listed states by records within each month, with the rank
    the state held the month before (NULL for month 1 or no records then)."""
    listed = code_lookup(state.select(F.col("code")))
    counts = (current.groupBy(to_int("i94mon").alias("month"),
                              F.col("i94addr").alias("state_code"))
              .agg(F.count(F.lit(1)).alias("arrivals"))
              .join(listed, F.col("state_code") == F.col("code"), "left_semi"))
    ranked = counts.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("arrivals")))
        .cast("int"))
    prev = ranked.select(F.col("state_code").alias("_s"), (F.col("month") + 1).alias("_m"),
                         F.col("rank").alias("prev_rank"))
    out = ranked.join(prev, (F.col("state_code") == F.col("_s")) & (F.col("month") == F.col("_m"))
                      & (F.col("month") > 1), "left")
    return out.select("month", "state_code", "arrivals", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def overstay_candidates(current: DataFrame, as_of: _dt.date = _dt.date(2017, 6, 30)) -> DataFrame:
    """Records with no departure whose admitted-until date lies before ``as_of``."""
    until = mmddyyyy_date("dtaddto")
    rows = current.where(F.col("depdate").isNull()).withColumn("admitted_until", until)
    due = rows.where(F.col("admitted_until") < F.lit(as_of))
    return due.select("cicid", F.col("i94port").alias("port_code"),
                      to_int("i94res").alias("country_code"), "visatype", "admitted_until",
                      F.datediff(F.lit(as_of), F.col("admitted_until")).alias("days_over"))


def late_filed_records(distinct_arrivals: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows arriving before the file's month, and the
    largest number of days such a row arrived early."""
    arrival = sas_date("arrdate")
    month_start = F.make_date(to_int("i94yr"), to_int("i94mon"), F.lit(1))
    early = F.when(arrival < month_start, F.datediff(month_start, arrival))
    return (distinct_arrivals.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(early).alias("late_rows"),
                 F.max(early).cast("int").alias("max_days_early")))


def visitors_present_daily(current: DataFrame) -> DataFrame:
    """Visitors in each state at the end of each day on which someone arrives or departs.

    Arrivals and departures are counted per state and day first; the running sums then
    go over a state's days, not its records.  ``no_departure`` counts those who arrived
    so far and have no recorded departure; ``present`` leaves them out.  Records that
    depart before they arrive are left out of everything.
    """
    arrived, departed = sas_date("arrdate"), sas_date("depdate")
    stays = (current.select(F.col("i94addr").alias("state_code"), arrived.alias("arrived"), departed.alias("departed"))
             .where("departed is null or departed >= arrived"))
    no = F.lit(0)
    events = F.array(
        F.struct(F.col("arrived").alias("day"), F.lit(1).alias("arrival"), no.alias("departure"),
                 F.col("departed").isNull().cast("int").alias("open")),
        F.struct(F.col("departed").alias("day"), no.alias("arrival"), F.lit(1).alias("departure"), no.alias("open")))
    days = (stays.select("state_code", F.explode(events).alias("e")).where("e.day is not null")
            .groupBy("state_code", "e.day").agg(F.sum("e.arrival").alias("arrivals"), F.sum("e.departure").alias("departures"),
                                                F.sum("e.open").alias("open")))
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    present = F.sum(F.col("arrivals") - F.col("departures") - F.col("open")).over(so_far)
    return days.select("state_code", "day", "arrivals", "departures", present.alias("present"),
                       F.sum("open").over(so_far).alias("no_departure"))
