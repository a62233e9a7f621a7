"""Counting and ranking arrivals: the state comparison and the arrival reports.

Two inputs feed these reports:

* ``fact`` is the fact table built by
  :func:`portlake.operators.tables.fact_immigration` (distinct raw rows, typed);
* ``current`` is the current-records table built by
  :func:`portlake.operators.tables.current_records` (one row per ``cicid`` in its
  latest revision, raw column names, NaN turned into NULL).

Every report aggregates the arrivals to its grouping key first (Spark's
partial aggregation collapses rows inside each task before the shuffle), and
only then joins the handful of code-list rows, which are broadcast.  So the
arrivals are shuffled once, by the report's key, and never by a label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.columns import safe_ratio, sas_date, to_int
from portlake.operators.lookups import code_lookup


def _rows() -> Column:
    return F.count(F.lit(1))


def _share_within(count_col: str, *keys: str) -> Column:
    """count / the total of ``count_col`` over the rows sharing ``keys``.

    The window runs over already aggregated rows (one per group), so the
    partition it shuffles is small whatever the size of the arrivals.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return safe_ratio(F.col(count_col), F.sum(count_col).over(w))


# --- the state comparison -------------------------------------------------------


def foreign_born_by_state_code(demographic: DataFrame) -> DataFrame:
    """Sum of ``foreign_born`` per ``state_code`` over demographic rows.

    Every race row counts its city again (the grain of the source); NULL figures
    are skipped and a state whose figures are all NULL gets NULL.
    """
    return (demographic.groupBy("state_code")
            .agg(F.sum("foreign_born").cast("long").alias("foreign_born")))


def state_comparison(fact: DataFrame, state: DataFrame, demographic: DataFrame) -> DataFrame:
    """Arrivals per state name beside the state's foreign-born residents.

    The fact shrinks to one row per ``state_code`` before anything is joined.
    Names come from the state code list (broadcast).  Demographics are joined by
    code, never by name, so abbreviated or misspelt labels still match.  Codes
    that are NULL or unlisted form the NULL group, whose ``foreign_born`` is NULL.
    """
    per_code = fact.groupBy("state_code").agg(_rows().alias("n"))
    names = code_lookup(state.select(F.col("code"), F.col("state").alias("state_name")))
    named = per_code.join(names, per_code.state_code == names.code, "left")
    totals = foreign_born_by_state_code(demographic).withColumnRenamed("state_code", "fb_code")
    with_fb = named.join(totals, named.code == totals.fb_code, "left")
    return (with_fb.groupBy("state_name")
            .agg(F.sum("n").cast("long").alias("total_immigrants"),
                 F.sum(F.when(F.col("state_name").isNotNull(), F.col("foreign_born")))
                 .cast("long").alias("foreign_born")))


def top_states_foreign_born(demographic: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` states (upper-cased names) with the most foreign-born residents."""
    totals = (demographic.groupBy("state")
              .agg(F.sum("foreign_born").cast("long").alias("total_foreign_born")))
    return totals.orderBy(F.desc_nulls_last("total_foreign_born"), F.asc("state")).limit(k)


def arrivals_by_state_name(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Fact rows per state name; NULL and unlisted codes share the NULL group."""
    per_code = fact.groupBy("state_code").agg(_rows().alias("n"))
    names = code_lookup(state.select("code", "state"))
    return (per_code.join(names, per_code.state_code == names.code, "left")
            .groupBy("state").agg(F.sum("n").cast("long").alias("total_count")))


def top_states_arrivals(fact: DataFrame, state: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` state names with the most arrivals; the NULL group can rank."""
    return (arrivals_by_state_name(fact, state)
            .orderBy(F.desc("total_count"), F.asc_nulls_last("state")).limit(k))


def top_k_overlap(fact: DataFrame, state: DataFrame, demographic: DataFrame, k: int = 3,
                  min_shared: int = 2) -> DataFrame:
    """Do the top-``k`` state codes by arrivals and by foreign-born residents share
    at least ``min_shared`` codes?  One row: the shared codes, their number and
    the verdict.  Only listed codes compete on arrivals; states whose
    foreign-born figures are all NULL do not compete on residents."""
    listed = code_lookup(state.select(F.col("code")))
    by_arrivals = (fact.groupBy("state_code").agg(_rows().alias("n"))
                   .join(listed, F.col("state_code") == F.col("code"), "left_semi")
                   .orderBy(F.desc("n"), F.asc("state_code")).limit(k)
                   .select("state_code"))
    by_residents = (foreign_born_by_state_code(demographic)
                    .where(F.col("foreign_born").isNotNull())
                    .orderBy(F.desc("foreign_born"), F.asc("state_code")).limit(k)
                    .select("state_code"))
    shared = by_arrivals.intersect(by_residents)
    return (shared.agg(F.sort_array(F.collect_list("state_code")).alias("shared_codes"))
            .select("shared_codes",
                    F.size("shared_codes").cast("int").alias("shared"),
                    (F.size("shared_codes") >= min_shared).alias("holds")))


# --- arrival reports over the current records -----------------------------------


def arrivals_by_port_month(current: DataFrame, city: DataFrame) -> DataFrame:
    """Records per port and month, with the port label and the port's share of
    the month's records."""
    counts = (current.groupBy(F.col("i94port").alias("port_code"),
                              to_int("i94mon").alias("month"))
              .agg(_rows().alias("arrivals")))
    labels = code_lookup(city.select(F.col("code"), F.col("city").alias("port_name")))
    return (counts.join(labels, counts.port_code == labels.code, "left")
            .select("port_code", "month", "port_name", "arrivals",
                    _share_within("arrivals", "month").alias("share")))


def arrivals_by_origin_country(current: DataFrame, countries: DataFrame) -> DataFrame:
    """Records per residence country with its name and rank (1 = most arrivals,
    ties by lower code, the NULL group last)."""
    counts = (current.groupBy(to_int("i94res").alias("country_code"))
              .agg(_rows().alias("arrivals")))
    labels = code_lookup(countries.select(F.col("code"), F.col("country")))
    ranked = Window.orderBy(F.col("country_code").isNull(), F.desc("arrivals"),
                            F.asc("country_code"))
    return (counts.join(labels, counts.country_code == labels.code, "left")
            .select("country_code", "country", "arrivals",
                    F.row_number().over(ranked).cast("int").alias("rank")))


def arrivals_by_visa_month(current: DataFrame, visa: DataFrame) -> DataFrame:
    """Records per month, visa category and class of admission."""
    counts = (current.groupBy(to_int("i94mon").alias("month"),
                              to_int("i94visa").alias("visa_code"), F.col("visatype"))
              .agg(_rows().alias("arrivals")))
    labels = code_lookup(visa.select(F.col("code"), F.col("visa")))
    return (counts.join(labels, counts.visa_code == labels.code, "left")
            .select("month", "visa_code", "visatype", "visa", "arrivals"))


def arrivals_by_mode(current: DataFrame, mode: DataFrame) -> DataFrame:
    """Records per travel mode with its label and share of all records."""
    counts = current.groupBy(to_int("i94mode").alias("mode_code")).agg(_rows().alias("arrivals"))
    labels = code_lookup(mode.select(F.col("code"), F.col("mode")))
    return (counts.join(labels, counts.mode_code == labels.code, "left")
            .select("mode_code", "mode", "arrivals", _share_within("arrivals").alias("share")))


def stay_days(arrdate: str = "arrdate", depdate: str = "depdate") -> Column:
    """Length of stay in whole days: truncated departure minus truncated arrival."""
    return to_int(depdate) - to_int(arrdate)


def stay_length_by_visa(current: DataFrame) -> DataFrame:
    """Stay statistics per visa category over records with both dates and a
    non-negative stay; records without a departure and negative stays are
    counted.  Quantiles interpolate linearly at position p*(n-1)."""
    stay = stay_days()
    has_stay = F.col("depdate").isNotNull() & F.col("arrdate").isNotNull() & (stay >= 0)
    valid = F.when(has_stay, stay)
    return (current.groupBy(to_int("i94visa").alias("visa_code"))
            .agg(F.count(valid).alias("stays"),
                 F.avg(valid).alias("mean_stay"),
                 F.percentile(valid, F.lit(0.5)).alias("median_stay"),
                 F.percentile(valid, F.lit(0.9)).alias("p90_stay"),
                 F.max(valid).cast("int").alias("max_stay"),
                 F.count(F.when(F.col("depdate").isNull(), 1)).alias("no_departure"),
                 F.count(F.when(F.col("depdate").isNotNull() & F.col("arrdate").isNotNull()
                                & (stay < 0), 1)).alias("negative_stays")))


def age_band(age: Column) -> Column:
    """Ten-year band of an age: '0-9' ... '80-89', '90+', or 'unknown' when the age
    is missing or negative."""
    low = F.floor(age / 10) * 10
    return (F.when(age.isNull() | (age < 0), F.lit("unknown"))
            .when(age >= 90, F.lit("90+"))
            .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))))


def age_band_by_country(current: DataFrame) -> DataFrame:
    """Records per residence country and ten-year age band, with the band's share
    of the country's records."""
    counts = (current.groupBy(to_int("i94res").alias("country_code"),
                              age_band(to_int("i94bir")).alias("band"))
              .agg(_rows().alias("arrivals")))
    return counts.select("country_code", "band", "arrivals",
                         _share_within("arrivals", "country_code").alias("share"))


def arrivals_by_age_and_visa(current: DataFrame, visas: DataFrame) -> DataFrame:
    """Records per visa category and ten-year age band, with the band's share of
    the category's records.  A missing category is one group without a label."""
    counts = (current.groupBy(to_int("i94visa").alias("visa_code"), age_band(to_int("i94bir")).alias("band"))
              .agg(_rows().alias("arrivals")))
    labelled = counts.join(code_lookup(visas), counts["visa_code"] == visas["code"], "left")
    return labelled.select("visa_code", "band", "visa", "arrivals",
                           _share_within("arrivals", "visa_code").alias("share"))


def gender_mix_by_country(current: DataFrame) -> DataFrame:
    """Records per citizenship country and recorded sex, with shares."""
    counts = (current.groupBy(to_int("i94cit").alias("country_code"), F.col("gender"))
              .agg(_rows().alias("arrivals")))
    return counts.select("country_code", "gender", "arrivals",
                         _share_within("arrivals", "country_code").alias("share"))


def airline_share_by_port(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` carriers with most records per port (ties by airline name), with
    their share of the port's records that name a carrier."""
    counts = (current.where(F.col("airline").isNotNull())
              .groupBy(F.col("i94port").alias("port_code"), "airline")
              .agg(_rows().alias("arrivals")))
    w = Window.partitionBy("port_code").orderBy(F.desc("arrivals"), F.asc("airline"))
    ranked = counts.select("port_code", "airline", "arrivals",
                           F.row_number().over(w).cast("int").alias("rank"),
                           _share_within("arrivals", "port_code").alias("share"))
    return ranked.where(F.col("rank") <= k).select("port_code", "airline", "rank", "arrivals",
                                                   "share")


def weekday_profile_by_port(current: DataFrame) -> DataFrame:
    """Records per port and ISO day of the week (1 = Monday ... 7 = Sunday)."""
    weekday = ((F.dayofweek(sas_date("arrdate")) + 5) % 7 + 1).cast("int")
    counts = (current.groupBy(F.col("i94port").alias("port_code"), weekday.alias("weekday"))
              .agg(_rows().alias("arrivals")))
    return counts.select("port_code", "weekday", "arrivals",
                         _share_within("arrivals", "port_code").alias("share"))


def arrivals_cube(current: DataFrame) -> DataFrame:
    """Arrivals and mean stay for every combination of month, visa, country and state,
    with all subtotals.

    ``level`` names the dimensions of a row, so a subtotal is not taken for a missing
    value.  Records are counted per full combination first; only those counts are
    multiplied into the sixteen levels.
    """
    stay = to_int("depdate") - to_int("arrdate")
    stay = F.when(stay >= 0, stay)
    dimensions = {"month": to_int("i94mon"), "visa_code": to_int("i94visa"), "country_code": to_int("i94res"),
                  "state_code": F.col("i94addr")}
    counts = current.groupBy(*[c.alias(n) for n, c in dimensions.items()]).agg(
        F.count("*").alias("n"), F.count(stay).alias("stays"), F.sum(stay).alias("days"))
    level = F.concat_ws("+", *[F.when(F.grouping(n) == 0, n) for n in dimensions])
    cube = counts.cube(*dimensions).agg(
        level.alias("level"), F.sum("n").alias("arrivals"), F.try_divide(F.sum("days"), F.sum("stays")).alias("mean_stay"))
    return cube.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
                       *dimensions, "arrivals", "mean_stay")


def correlations(pairs: DataFrame, measures: list[str]) -> DataFrame:
    """Linear and rank correlation of x and y per measure, over pairs without a NULL.

    ``pairs`` has measure, x and y.  Equal values share the mean of their ranks.  A
    correlation is NULL without two different values on each side.
    """
    def ranked(name: str):
        inside = Window.partitionBy("measure")
        ties = F.count("*").over(Window.partitionBy("measure", name))
        return (F.rank().over(inside.orderBy(name)) + (ties - 1) / 2).alias(f"{name}_rank")

    full = pairs.where("x is not null and y is not null").select("*", ranked("x"), ranked("y"))
    def correlation(x: str, y: str):
        value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))

    bounded = [correlation("x", "y").alias("pearson"), correlation("x_rank", "y_rank").alias("spearman")]
    found = full.groupBy("measure").agg(F.count("*").alias("pairs"), *bounded)
    wanted = pairs.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return wanted.join(found, "measure", "left").select("measure", F.coalesce("pairs", F.lit(0)).alias("pairs"), "pearson", "spearman")
