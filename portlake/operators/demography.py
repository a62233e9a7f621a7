"""State-level figures from the city demographics, and arrivals set beside them.

The demographic rows repeat each city's figures on every race row; queries
that need city figures collapse those rows to one per city first.  Joins to
the arrivals are always by ``state_code``, after the arrivals have been
reduced to one row per join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.columns import safe_ratio, to_int
from portlake.operators.lookups import code_lookup

# The figures that describe a city (they repeat on each of its race rows).
CITY_FIGURES = ["med_age", "male_pop", "female_pop", "total_pop", "no_veterans",
                "foreign_born", "average_household_size"]


def _norm(c: str):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def state_name_mismatches(state: DataFrame, demographics: DataFrame) -> DataFrame:
    """State codes whose demographic state name differs from the code-list label
    (both upper-cased and trimmed) -- the names a join by name would lose."""
    pairs = demographics.select("state_code", "state").distinct()
    labels = code_lookup(state.select(F.col("code"), F.col("state").alias("label_name")))
    joined = pairs.join(labels, pairs.state_code == labels.code, "inner")
    return (joined.where(_norm("state") != _norm("label_name"))
            .select("code", "label_name", F.col("state").alias("demographic_name")))


def cities(demographic: DataFrame) -> DataFrame:
    """One row per city: a distinct (state_code, city, city figures)."""
    return demographic.select("state_code", "city", *CITY_FIGURES).distinct()


def state_population_totals(demographic: DataFrame) -> DataFrame:
    """Per state: cities and summed city figures, every city counted once."""
    sums = [F.sum(c).cast("long").alias(c)
            for c in ["total_pop", "male_pop", "female_pop", "no_veterans", "foreign_born"]]
    return (cities(demographic).groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("cities"), *sums)
            .withColumn("foreign_born_share", safe_ratio("foreign_born", "total_pop")))


def race_share_by_state(demographic: DataFrame) -> DataFrame:
    """Residents per state and race group, with the group's share of the state."""
    per_race = (demographic.groupBy("state_code", "race")
                .agg(F.coalesce(F.sum("race_count"), F.lit(0)).cast("long").alias("residents")))
    total = F.sum("residents").over(Window.partitionBy("state_code"))
    return per_race.withColumn("share", safe_ratio(F.col("residents"), total))


def arrivals_per_capita(current: DataFrame, state: DataFrame, totals: DataFrame) -> DataFrame:
    """Arrivals per thousand residents of each listed state with residents data."""
    counts = current.groupBy(F.col("i94addr").alias("a_code")).agg(F.count(F.lit(1)).alias("n"))
    labels = code_lookup(state.select(F.col("code").alias("state_code"),
                                      F.col("state").alias("state_name")))
    with_pop = labels.join(totals.select("state_code", "total_pop"), "state_code", "inner")
    joined = with_pop.join(counts, with_pop.state_code == counts.a_code, "left")
    arrivals = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("state_code", "state_name", arrivals.alias("arrivals"), "total_pop",
                         safe_ratio(arrivals * 1000, F.col("total_pop")).alias("per_thousand"))


def arrivals_by_demography(fact: DataFrame, countries: DataFrame,
                           demographic: DataFrame) -> DataFrame:
    """Arrivals per state and residence country beside the state's residents per
    race.  A state without demographics keeps one row with NULL race."""
    groups = (fact.groupBy("state_code", "origin_country_code")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    names = code_lookup(countries.select(F.col("code"), F.col("country")))
    named = groups.join(names, groups.origin_country_code == names.code, "left").drop("code")
    residents = (demographic.groupBy(F.col("state_code").alias("r_code"), "race")
                 .agg(F.sum("race_count").cast("long").alias("residents")))
    joined = named.join(residents, named.state_code == residents.r_code, "left")
    return joined.select("state_code", to_int("origin_country_code").alias("origin_country_code"),
                         "country", "race", "arrivals", "residents")
