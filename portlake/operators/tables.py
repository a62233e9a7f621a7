"""Builders of the star schema: the arrivals fact and its dimensions.

Each builder maps raw DataFrames to a table DataFrame; storing is left to the
jobs in :mod:`portlake.plans.warehouse`.  Surrogate ids are added last, after
every filter and de-duplication, so filters still reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake import schemas
from portlake.functions.columns import iso_date, nan_to_null, revision_of, sas_date, to_int
from portlake.operators import labels, repeats

# Fact columns copied from the raw record unchanged, in stored order.
_FACT_COPIED = ["cicid", "count", "admnum"]
_FACT_TEXT = ["dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
              "dtaddto", "gender", "insnum", "airline", "fltno", "visatype"]


def fact_columns() -> list:
    """The fact's projection of a raw arrival row (without the id)."""
    return [
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        to_int("i94cit").alias("city_code"),
        to_int("i94res").alias("origin_country_code"),
        to_int("i94mode").alias("mode_code"),
        to_int("i94bir").alias("age"),
        to_int("i94visa").alias("visa_code"),
        to_int("biryear").alias("birth_year"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        *[F.col(c) for c in _FACT_COPIED],
        F.col("i94port").alias("port_code"),
        F.col("i94addr").alias("state_code"),
        *[F.col(c) for c in _FACT_TEXT],
    ]


def distinct_arrivals(arrivals: DataFrame) -> DataFrame:
    """Raw arrival rows without their exact copies."""
    return repeats.distinct(arrivals, ["cicid", "source_file"])


def fact_immigration(arrivals: DataFrame, with_id: bool = True) -> DataFrame:
    """Distinct raw rows reshaped into the fact, with a unique ``immigration_id``.

    Copies are removed from the raw rows (all delivered columns) before any cast or
    drop, so records differing only in a dropped column stay apart.
    """
    fact = distinct_arrivals(arrivals).select(*fact_columns())
    if not with_id:
        return fact
    # months are loaded separately, so each one has a range of ids of its own
    month = (F.col("year") - 1970) * 12 + F.col("month")
    own_range = F.shiftleft(F.coalesce(month, F.lit(0)).cast("long"), 53)
    return fact.select((own_range + F.monotonically_increasing_id()).alias("immigration_id"), "*")


def fact_rows(arrivals: DataFrame, *columns: str) -> DataFrame:
    """The fact's rows with only ``columns`` of it.

    Rows equal in (cicid, source_file) are copies, so removing repeats moves
    these columns and that pair instead of every delivered column.
    """
    typed = arrivals.select("source_file", *fact_columns())
    return typed.select("source_file", *dict.fromkeys(["cicid", *columns])).distinct().select(*columns)


def dim_code_list(lines: DataFrame, which: str) -> DataFrame:
    """One of the five code-list dimensions: countries, city, mode, state, visa."""
    spec = {
        "countries": (labels.COUNTRY_BLOCK, "country", True),
        "city": (labels.PORT_BLOCK, "city", False),
        "mode": (labels.MODE_BLOCK, "mode", True),
        "state": (labels.STATE_BLOCK, "state", False),
        "visa": (labels.VISA_BLOCK, "visa", True),
    }[which]
    return labels.code_list(lines, *spec)


def temperature_rows(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Home-country rows with ``dt`` parsed (NULL when malformed)."""
    return (temperatures
            .where(F.col("Country") == country)
            .withColumn("parsed_dt", iso_date("dt")))


def dim_temperature(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Home-country monthly temperatures with date, year, month, upper-cased names."""
    rows = temperature_rows(temperatures, country).where(F.col("parsed_dt").isNotNull())
    return rows.select(
        F.col("parsed_dt").alias("dt"),
        "AverageTemperature", "AverageTemperatureUncertainty",
        F.upper("City").alias("City"), F.upper("Country").alias("Country"),
        "Latitude", "Longitude",
        F.year("parsed_dt").alias("year"), F.month("parsed_dt").alias("month"))


def temperature_quarantine(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Home-country rows whose ``dt`` is malformed, kept aside with a reason."""
    return (temperature_rows(temperatures, country)
            .where(F.col("parsed_dt").isNull())
            .drop("parsed_dt")
            .withColumn("reason", F.lit("malformed_dt")))


def dim_demographic(demographics: DataFrame, with_id: bool = True) -> DataFrame:
    """Upper-cased names, renamed columns, exact repeats removed, a unique id."""
    renamed = (demographics
               .withColumn("city", F.upper("city"))
               .withColumn("state", F.upper("state"))
               .withColumnsRenamed(schemas.DEMOGRAPHIC_RENAMES)
               .select(*[c for c in schemas.DIM_DEMOGRAPHIC.fieldNames() if c != "demographic_id"])
               .distinct())
    if not with_id:
        return renamed
    return renamed.withColumn("demographic_id", F.monotonically_increasing_id())


def latest_of_few(arrivals: DataFrame, names: list[str]) -> DataFrame:
    """:func:`current_records` where most records have one row: only the others are shuffled."""
    alone, others = repeats.split(arrivals, ["cicid"], repeats.repeated_keys(["cicid"], arrivals))
    return without_nan(alone, names).unionByName(current_records(others, names))


def without_nan(arrivals: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names``, in which NaN becomes NULL except in the key ``cicid``."""
    numeric = set(schemas.ARRIVAL_NUMERIC_COLUMNS) - {"cicid"}
    return arrivals.select(*[nan_to_null(c).alias(c) if c in numeric else c for c in names])


def current_records(arrivals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivered revision of every record, one row per ``cicid``.

    A row's revision is N for files named ``..._rN.sas7bdat``, else 0; the
    highest revision wins, then the greatest file name.  NaN becomes NULL.
    ``columns`` limits the carried columns to what the caller needs, so the
    shuffle by ``cicid`` moves only those.  Map-side partial aggregation
    collapses exact repeats before the shuffle.
    """
    names = [f.name for f in schemas.ARRIVALS.fields]
    wanted = names if columns is None else [c for c in names if c in set(columns)]
    carried = [c for c in wanted if c != "cicid"]
    numeric = set(schemas.ARRIVAL_NUMERIC_COLUMNS)
    prepared = arrivals.select(
        "cicid",
        *[(nan_to_null(c) if c in numeric else F.col(c)).alias(c)
          for c in dict.fromkeys(carried + ["source_file"])],
        revision_of("source_file").alias("revision"))
    payload = F.struct(*[F.col(c) for c in dict.fromkeys(carried + ["source_file", "revision"])])
    latest = (prepared.groupBy("cicid")
              .agg(F.max_by(payload, F.struct("revision", "source_file")).alias("r")))
    out = latest.select("cicid", "r.*")
    keep = ["cicid", *carried]
    if columns is None:
        keep.append("revision")
    else:
        keep += [c for c in ("source_file", "revision") if c in columns and c not in keep]
    return out.select(*keep)
