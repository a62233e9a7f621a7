"""Reports over a folder of raw inputs, one function per report.

Every function takes the session and the folder holding the raw inputs and
returns a lazy DataFrame; see :mod:`portlake.plans.inputs` for what is derived
from which input.  The work itself lives in :mod:`portlake.operators`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions.columns import revision_of
from portlake.kept_tables import current_table, upsert_arrivals
from portlake.operators import (airports, analytics, approx, climate, demography, linkage, lookups, models,
                                quality, revisions, timeseries)
from portlake.plans import warehouse
from portlake.plans.inputs import Inputs
from portlake.sources import files, raw
from portlake.storage import fresh_dir

def distinct_rows(arrivals: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct arrival rows, carrying only ``columns``.

    Rows equal in (cicid, source_file) are copies of one another, so the
    distinct (cicid, source_file, columns) are exactly the distinct rows; the
    de-duplicating shuffle then moves a few columns instead of all of them.
    """
    keep = ["cicid", "source_file", *[c for c in columns if c not in ("cicid", "source_file")]]
    return arrivals.select(*keep).distinct()


# --- reading and building tables -------------------------------------------------


def _stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One warehouse table, stored under a new folder of the shared store and read back."""
    return warehouse.build_table(spark, root, fresh_dir(spark, "warehouse"), name)


def scan_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records read with the declared schema, NaN turned into NULL."""
    return raw.scan_arrivals(spark, root)


def fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact: distinct raw rows, typed, with a unique id."""
    return _stored_table(spark, root, "immigration")


def label_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """All five code lists of the label text as (block, code, label)."""
    return Inputs(spark, root).code_lists


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "countries")


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "city")


def dim_mode(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "mode")


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "state")


def dim_visa(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "visa")


def dim_temperature(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "temperature")


def dim_demographic(spark: SparkSession, root: str) -> DataFrame:
    return _stored_table(spark, root, "demographic")


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """Home airports with the port codes of their town, stored and read back."""
    i = Inputs(spark, root)
    airport = airports.dim_airport(i.airport_codes, climate.port_city_state(i.dim("city")))
    path = fresh_dir(spark, "airport")
    files.write_table(airport, path)
    return files.read_table(spark, path, airport.schema)


def merge_arrival_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Current records: each record once, in its latest delivered revision.

    They are upserted into a stored table and read back from it.
    """
    current = current_table(spark, fresh_dir(spark, "current"))
    upsert_arrivals(Inputs(spark, root).arrivals, current)
    return current.read().withColumn("revision", revision_of("source_file"))


# --- the state comparison ------------------------------------------------------


def state_comparison(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.state_comparison(i.fact_of("state_code"), i.dim("state"), i.dim_demographic)


def top_states_foreign_born(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_states_foreign_born(Inputs(spark, root).dim_demographic)


def top_states_arrivals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.top_states_arrivals(i.fact_of("state_code"), i.dim("state"))


def top_k_overlap(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.top_k_overlap(i.fact_of("state_code"), i.dim("state"), i.dim_demographic)


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    fact = i.fact_of("cicid", "arrival_date", "city_code", "origin_country_code", "port_code", "mode_code", "state_code", "visa_code")
    return lookups.decode_arrivals(fact, i.dim("countries"), i.dim("city"), i.dim("mode"),
                                   i.dim("state"), i.dim("visa"))


# --- arrival reports -----------------------------------------------------------


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.arrivals_by_port_month(i.current_of("i94port", "i94mon"), i.dim("city"))


def arrivals_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.arrivals_by_origin_country(i.current_of("i94res"), i.dim("countries"))


def arrivals_by_visa_month(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.arrivals_by_visa_month(i.current_of("i94mon", "i94visa", "visatype"), i.dim("visa"))


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.arrivals_by_mode(i.current_of("i94mode"), i.dim("mode"))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stay_length_by_visa(Inputs(spark, root).current_of("i94visa", "arrdate", "depdate"))


def age_band_by_country(spark: SparkSession, root: str) -> DataFrame:
    return analytics.age_band_by_country(Inputs(spark, root).current_of("i94res", "i94bir"))


def arrivals_by_age_and_visa(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analytics.arrivals_by_age_and_visa(i.current_of("i94visa", "i94bir"), i.dim("visa"))


def gender_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gender_mix_by_country(Inputs(spark, root).current_of("i94cit", "gender"))


def airline_share_by_port(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airline_share_by_port(Inputs(spark, root).current_of("i94port", "airline"))


def weekday_profile_by_port(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_profile_by_port(Inputs(spark, root).current_of("i94port", "arrdate"))


def arrivals_cube(spark: SparkSession, root: str) -> DataFrame:
    return analytics.arrivals_cube(Inputs(spark, root).current_of("i94mon", "i94visa", "i94res", "i94addr", "arrdate", "depdate"))


def revision_change_log(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_change_log(Inputs(spark, root).arrivals)


# --- profiling and validation -------------------------------------------------


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.constant_columns(Inputs(spark, root).arrivals)


def distinct_values_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_values_profile(
        distinct_rows(Inputs(spark, root).arrivals, quality.PROFILED_COLUMNS))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return quality.describe_numeric(Inputs(spark, root).arrivals)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(Inputs(spark, root).arrivals)


def code_validity_report(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    coded = [*quality.NUMERIC_CODED, *quality.TEXT_CODED]
    return quality.code_validity_report(distinct_rows(i.arrivals, coded), i.code_lists)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(Inputs(spark, root).arrivals)


def quarantine_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival rows that break a validation rule, with the first rule."""
    return warehouse.route_arrivals(spark, root, fresh_dir(spark, "warehouse"))


# --- demographics --------------------------------------------------------------


def state_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return demography.state_name_mismatches(i.dim("state"), i.demographics)


def state_population_totals(spark: SparkSession, root: str) -> DataFrame:
    return demography.state_population_totals(Inputs(spark, root).dim_demographic)


def race_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return demography.race_share_by_state(Inputs(spark, root).dim_demographic)


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    totals = demography.state_population_totals(i.dim_demographic)
    return demography.arrivals_per_capita(i.current_of("i94addr"), i.dim("state"), totals)


def arrivals_by_demography(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return demography.arrivals_by_demography(i.fact_of("state_code", "origin_country_code"), i.dim("countries"), i.dim_demographic)


def demographics_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Every port beside the demographic rows of its state."""
    i = Inputs(spark, root)
    ports = climate.port_city_state(i.dim("city")).select(
        F.col("code").alias("port_code"), F.col("city").alias("port_city"), F.col("state").alias("port_state"), "placeholder")
    return lookups.left_join(ports, i.dim_demographic.drop("demographic_id"), "port_state", "state_code")


# --- time series ---------------------------------------------------------------


def state_month_ranking(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return timeseries.state_month_ranking(i.current_of("i94mon", "i94addr"), i.dim("state"))


def daily_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_arrivals_by_port(Inputs(spark, root).current_of("i94port", "arrdate"))


def rolling_7day_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_7day_arrivals_by_port(Inputs(spark, root).current_of("i94port", "arrdate"))


def daily_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = timeseries.rolling_7day_arrivals_by_port(Inputs(spark, root).current_of("i94port", "arrdate"))
    return timeseries.daily_count_anomalies(series)


def visitors_present_daily(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.visitors_present_daily(Inputs(spark, root).current_of("i94addr", "arrdate", "depdate"))


def month_over_month_by_state(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.month_over_month_by_state(Inputs(spark, root).current_of("i94addr", "i94mon"))


def overstay_candidates(spark: SparkSession, root: str,
                        as_of: _dt.date = _dt.date(2017, 6, 30)) -> DataFrame:
    return timeseries.overstay_candidates(Inputs(spark, root).current_of("i94port", "i94res", "visatype", "depdate", "dtaddto"), as_of)


def late_filed_records(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.late_filed_records(
        distinct_rows(Inputs(spark, root).arrivals, ["i94yr", "i94mon", "arrdate"]))


# --- climate ---------------------------------------------------------------------


def port_city_state(spark: SparkSession, root: str) -> DataFrame:
    return climate.port_city_state(Inputs(spark, root).dim("city"))


def arrivals_by_climate(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return climate.arrivals_by_climate(i.fact_of("port_code", "month", "arrival_date"), climate.port_city_state(i.dim("city")),
                                       i.dim_temperature)


def temperature_climatology(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_climatology(Inputs(spark, root).dim_temperature)


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_anomalies(Inputs(spark, root).dim_temperature)


def warming_trend_by_city(spark: SparkSession, root: str) -> DataFrame:
    return climate.warming_trend_by_city(Inputs(spark, root).dim_temperature)


def temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_gap_fill(Inputs(spark, root).dim_temperature)


def nearest_climate_city(spark: SparkSession, root: str) -> DataFrame:
    """The city with temperature readings that is nearest to each home airport."""
    i = Inputs(spark, root)
    return airports.nearest_climate_city(airports.home_airports(i.airport_codes), airports.climate_cities(i.dim_temperature))


def arrivals_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Whether arrivals follow foreign-born residents, population or climate, over all states and ports."""
    i = Inputs(spark, root)
    totals = demography.state_population_totals(i.dim_demographic)
    states = arrivals_per_capita(spark, root).select("state_code", "arrivals").join(totals, "state_code")
    residents = ["foreign_born", "total_pop", "no_veterans", "foreign_born_share"]
    value = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y")) for m in residents]))
    pairs = states.select("arrivals", value.alias("v")).select("v.measure", F.col("arrivals").cast("double").alias("x"), "v.y")
    weather = arrivals_by_climate(spark, root).select(
        F.lit("avg_temperature").alias("measure"), F.col("arrivals").cast("double").alias("x"), F.col("avg_temperature").alias("y"))
    return analytics.correlations(pairs.union(weather), [*residents, "avg_temperature"])


# --- approximate summaries, sampling and linkage --------------------------------


def approx_distinct_travellers_by_port(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_travellers_by_port(Inputs(spark, root).current_of("i94port", "admnum"))


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_stay_quantiles(Inputs(spark, root).current_of("i94visa", "arrdate", "depdate"))


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_routes(Inputs(spark, root).current_of("i94res", "i94port"))


def stratified_sample_by_port(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_sample_by_port(Inputs(spark, root).current_of("i94port"))


def traveller_record_linkage(spark: SparkSession, root: str) -> DataFrame:
    return linkage.link_records(Inputs(spark, root).arrivals.select("cicid", "admnum", "insnum"))



# --- the stored warehouse ---------------------------------------------------------


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Store all eight tables under a new folder of the shared store; report
    each stored table's row count and check."""
    return warehouse.build_warehouse(spark, root, fresh_dir(spark, "warehouse"))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact, read it back and check that it has rows."""
    out = fresh_dir(spark, "warehouse")
    warehouse.store_fact(spark, root, out)
    return warehouse.check_tables(spark, out, ["immigration"])


def check_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse, then check all eight stored tables together."""
    out = fresh_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, root, out)
    return warehouse.check_all_tables(spark, out)


def check_left_join(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return warehouse.check_left_join(i.fact_of("state_code"), i.dim("state"))


def refresh_month(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered month into a partitioned fact one month at a time,
    reload each month once more, and summarise the stored months."""
    arrivals = Inputs(spark, root).arrivals
    months = [(int(r.y), int(r.m)) for r in
              arrivals.select(F.col("i94yr").alias("y"), F.col("i94mon").alias("m"))
              .distinct().orderBy("y", "m").collect()]
    fact_root = fresh_dir(spark, "fact")
    for _ in range(2):
        for ym in months:
            warehouse.load_months(arrivals, fact_root, [ym])
    return warehouse.month_summary(warehouse.read_partitioned_fact(spark, fact_root))


# --- clusters, models and forecasts ------------------------------------------------


def climate_city_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.climate_city_clusters(Inputs(spark, root).dim_temperature)


def port_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.port_profile_clusters(Inputs(spark, root).current_of("i94port", "i94mon", "i94visa"))


def overstay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.overstay_risk_model(Inputs(spark, root).current_of("visatype", "i94res", "i94port", "i94visa", "i94bir", "arrdate", "dtaddto", "depdate"))


def stay_length_model(spark: SparkSession, root: str) -> DataFrame:
    return models.stay_length_model(Inputs(spark, root).current_of("visatype", "i94res", "i94port", "i94visa", "i94bir", "arrdate", "dtaddto", "depdate"))


def port_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.port_arrival_forecast(Inputs(spark, root).current_of("i94port", "arrdate"))
