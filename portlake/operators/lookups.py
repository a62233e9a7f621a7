"""Joins of arrivals to their code lists, and join checks.

Code lists come from one label file (hundreds of rows, fixed by the format
text, not by the arrivals), so they are broadcast.  Anything derived from the
arrivals, demographics or temperatures is left to the planner: its size
estimate, and adaptive execution's measured sizes, decide between broadcast
and a shuffled join.  Facts are aggregated to their key before any join
whenever the result only needs counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_lookup(dim: DataFrame) -> DataFrame:
    """Mark a code list as broadcast: its size is bounded by the label text."""
    return F.broadcast(dim)


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer equi-join keeping both keys; NULL keys match nothing and a
    right key given twice repeats its left rows."""
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), "left")


def left_join_report(left: DataFrame, right: DataFrame, left_key: str,
                     right_key: str) -> DataFrame:
    """Counts of a left join without materialising it.

    Both sides shrink to one row per key first (left: rows per key, right:
    copies per key), so the join moves key counts, not rows.  ``joined_rows``
    equals the row count of the full left outer join.
    """
    lk = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    rk = (right.where(F.col(right_key).isNotNull())
          .groupBy(F.col(right_key).alias("k")).agg(F.count(F.lit(1)).alias("m")))
    j = lk.join(rk, "k", "left")
    matched = F.col("m").isNotNull()
    return j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(F.col("n") * F.coalesce(F.col("m"), F.lit(1))), F.lit(0))
        .cast("long").alias("joined_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).cast("long")
        .alias("matched_rows"),
        F.coalesce(F.sum(F.when(~matched & F.col("k").isNotNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("null_key_rows"),
    ).withColumn("passed", F.col("joined_rows") > 0)


def decode_arrivals(fact: DataFrame, countries: DataFrame, city: DataFrame, mode: DataFrame,
                    state: DataFrame, visa: DataFrame) -> DataFrame:
    """Every code label attached to each fact row; unknown codes give NULL.

    Six broadcast hash joins in one stage: no shuffle of the fact.
    """
    f = fact.select("cicid", "arrival_date", "city_code", "origin_country_code", "port_code",
                    "mode_code", "state_code", "visa_code")
    cit = code_lookup(countries.select(F.col("code").alias("c1"),
                                       F.col("country").alias("citizenship_country")))
    res = code_lookup(countries.select(F.col("code").alias("c2"),
                                       F.col("country").alias("residence_country")))
    prt = code_lookup(city.select(F.col("code").alias("c3"), F.col("city").alias("port_name")))
    mod = code_lookup(mode.select(F.col("code").alias("c4"), F.col("mode").alias("mode_name")))
    st = code_lookup(state.select(F.col("code").alias("c5"), F.col("state").alias("state_name")))
    vis = code_lookup(visa.select(F.col("code").alias("c6"), F.col("visa").alias("visa_name")))
    out = (f.join(cit, f.city_code == cit.c1, "left")
           .join(res, f.origin_country_code == res.c2, "left")
           .join(prt, f.port_code == prt.c3, "left")
           .join(mod, f.mode_code == mod.c4, "left")
           .join(st, f.state_code == st.c5, "left")
           .join(vis, f.visa_code == vis.c6, "left"))
    return out.select("cicid", "arrival_date", "city_code", "citizenship_country",
                      "origin_country_code", "residence_country", "port_code", "port_name",
                      "mode_code", "mode_name", "state_code", "state_name", "visa_code",
                      "visa_name")
