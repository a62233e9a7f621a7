"""Profiling, validation and table checks of the arrival records.

Profiles over many columns are written as one wide aggregation (one pass over
the data, partial aggregates combined after a single small shuffle) followed
by an ``unpivot`` of the one-row result, instead of one job per column.
Validation routes each distinct row to the fact or to a quarantine with the
first rule it breaks; the code list it checks against is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.functions.columns import nan_to_null, to_int
from portlake.operators.lookups import code_lookup
from portlake.storage import stored


def _is_double(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.DoubleType)


def _missing(field: T.StructField) -> Column:
    """NULL, or NaN for a double column."""
    c = F.col(field.name)
    return (c.isNull() | F.isnan(c)) if _is_double(field) else c.isNull()


def _value(field: T.StructField) -> Column:
    return nan_to_null(field.name) if _is_double(field) else F.col(field.name)


def _long_form(wide: DataFrame, columns: list[str], prefixes: list[str]) -> DataFrame:
    """Turn one wide row of ``<prefix>__<column>`` statistics into one row per
    column with one field per prefix."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"`{p}__{c}`").alias(p) for p in prefixes]).alias(f"s{i}")
               for i, c in enumerate(columns)]
    return (wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in double columns; empty strings
    are values), with the fraction of all rows."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count(F.when(_missing(f), 1)).alias(f"null_rows__{f.name}") for f in fields])
    long = _long_form(wide.withColumns({f"rows__{f.name}": F.col("rows") for f in fields}),
                      [f.name for f in fields], ["rows", "null_rows"])
    return long.select("column_name", F.col("rows").cast("long"),
                       F.col("null_rows").cast("long"),
                       F.try_divide("null_rows", "rows").alias("null_fraction"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns that hold one value: every value missing, or none missing and all
    equal.  NaN counts as missing.  Repeated rows do not change the answer."""
    fields = df.schema.fields
    aggs = []
    for f in fields:
        v = _value(f)
        aggs += [F.count(v).alias(f"n__{f.name}"),
                 F.min(v).cast("string").alias(f"lo__{f.name}"),
                 F.max(v).cast("string").alias(f"hi__{f.name}")]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = _long_form(wide.withColumns({f"rows__{f.name}": F.col("rows") for f in fields}),
                      [f.name for f in fields], ["rows", "n", "lo", "hi"])
    constant = (F.col("n") == 0) | ((F.col("n") == F.col("rows")) & (F.col("lo") == F.col("hi")))
    return long.where(constant).select("column_name")


# The ten little-documented arrival columns whose values are profiled.
PROFILED_COLUMNS = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa",
                    "delete_recdup", "entdepa", "entdepd", "entdepu", "insnum"]


def distinct_values_profile(df: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Every distinct value (NULL included, NaN as NULL) of ``columns`` with its
    row count.  Values are written as text the way Spark casts them."""
    by_name = {f.name: f for f in df.schema.fields}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _value(by_name[c]).cast("string").alias("value"))
        for c in columns]))
    return (df.select(cells.alias("cell")).select("cell.*")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def exact_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, q1, median, q3) of double columns, interpolated at p*(n-1).

    NaN counts as missing; a column without values has no row.  The distinct
    values are sorted across all tasks, and a value's rank follows from the
    totals of the tasks before its own, so no task holds a whole column.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(c).alias("value")) for c in columns])).alias("cell"))
    counts = (cells.select("cell.*").where("value is not null")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    parts, _ = stored(counts.repartitionByRange("column_name", "value")
                      .withColumn("part", F.spark_partition_id()), "sorted-values")
    of_column = Window.partitionBy("column_name")
    totals = (parts.groupBy("column_name", "part").agg(F.sum("n").alias("total"))
              .withColumn("size", F.sum("total").over(of_column))
              .withColumn("earlier", F.sum("total").over(of_column.orderBy("part")) - F.col("total")))
    within = Window.partitionBy("column_name", "part").orderBy("value")
    ranked = (parts.join(totals, ["column_name", "part"])
              .withColumn("end", F.col("earlier") + F.sum("n").over(within))
              .withColumn("start", F.col("end") - F.col("n")))

    def quantile(p: float):
        at = F.max("size") - 1
        low, high = (F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("value")))
                     for rank in (F.floor(p * (F.col("size") - 1)), F.ceil(p * (F.col("size") - 1))))
        return low + (high - low) * (p * at - F.floor(p * at))

    return ranked.groupBy("column_name").agg(
        *[quantile(p).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per double
    column, NaN counted as missing."""
    cols = [f.name for f in df.schema.fields if _is_double(f)]
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"stddev__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}")]
    long = _long_form(df.agg(*aggs), cols, ["n", "mean", "stddev", "min", "max"])
    return (long.join(exact_quartiles(df, cols), "column_name", "left")
            .select("column_name", F.col("n").cast("long"), "mean", "stddev", "min", "q1", "median", "q3", "max"))


# Coded arrival columns and the code list each one is checked against.
NUMERIC_CODED = {"i94cit": "i94cntyl", "i94res": "i94cntyl", "i94mode": "i94model",
                 "i94visa": "i94visa"}
TEXT_CODED = {"i94port": "i94prtl", "i94addr": "i94addrl"}


def code_validity_report(arrivals: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Per coded column: rows, NULL rows, rows whose code is listed, rows whose
    code is not, and the number of distinct unlisted codes.

    Numeric codes compare as the truncated integer; text codes exactly.  Each
    column is reduced to (code, rows) first, so the check against the (small,
    broadcast) code lists runs on distinct codes only.
    """
    cells = F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("block"),
                   to_int(c).cast("string").alias("code")) for c, b in NUMERIC_CODED.items()],
        *[F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("block"),
                   F.col(c).alias("code")) for c, b in TEXT_CODED.items()]))
    per_code = (arrivals.select(cells.alias("cell")).select("cell.*")
                .groupBy("column_name", "block", "code").agg(F.count(F.lit(1)).alias("n")))
    numeric_blocks = list(set(NUMERIC_CODED.values()))
    listed = code_lookup(
        code_lists.select(
            "block",
            F.when(F.col("block").isin(numeric_blocks), F.col("code").try_cast("int")
                   .cast("string")).otherwise(F.col("code")).alias("listed_code"))
        .where(F.col("listed_code").isNotNull()).distinct())
    marked = per_code.join(listed, (per_code.block == listed.block)
                           & (per_code.code == listed.listed_code), "left")
    is_null = F.col("code").isNull()
    valid = F.col("listed_code").isNotNull()
    return (marked.groupBy("column_name")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long")
                 .alias("null_rows"),
                 F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).cast("long")
                 .alias("valid_rows"),
                 F.coalesce(F.sum(F.when(~is_null & ~valid, F.col("n"))), F.lit(0)).cast("long")
                 .alias("invalid_rows"),
                 F.count(F.when(~is_null & ~valid, 1)).alias("invalid_codes")))


def duplicate_report(arrivals: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, repeated rows, and the distinct
    ids of the file that also occur in another file."""
    per_file = arrivals.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    # Rows equal in (cicid, source_file) are copies, so each distinct pair is
    # one distinct row.
    id_files = arrivals.select("cicid", "source_file").distinct()
    distinct_per_file = (id_files.groupBy("source_file")
                         .agg(F.count(F.lit(1)).alias("distinct_rows")))
    files_per_id = id_files.groupBy("cicid").agg(F.count(F.lit(1)).alias("files"))
    shared = (id_files.join(files_per_id.where(F.col("files") > 1), "cicid", "left_semi")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("shared_ids")))
    return (per_file.join(distinct_per_file, "source_file", "left")
            .join(shared, "source_file", "left")
            .select("source_file", F.col("rows").cast("long"),
                    F.col("distinct_rows").cast("long"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                    F.coalesce(F.col("shared_ids"), F.lit(0)).cast("long").alias("shared_ids")))


# Validation rules in the order they are applied; a row gets the first it breaks.
def rejection_reason(port_listed: Column) -> Column:
    """The first rule a raw arrival row breaks, or NULL when it breaks none.

    ``port_listed`` is true when ``i94port`` is a listed port code.  NaN and NULL
    departure dates or ages break no rule.
    """
    dep = nan_to_null("depdate")
    arr = nan_to_null("arrdate")
    age = nan_to_null("i94bir")
    return (F.when(F.col("i94port").isNull() | ~F.coalesce(port_listed, F.lit(False)),
                   F.lit("unknown_port"))
            .when(dep < arr, F.lit("departure_before_arrival"))
            .when((age < 0) | (age > 120), F.lit("bad_age")))


def with_rejection_reason(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """``arrivals`` plus a ``reason`` column (NULL for rows that pass).

    ``ports`` is the port code list (``code`` column); it is broadcast, so the
    arrivals are checked where they are read, with no shuffle.
    """
    listed = code_lookup(ports.select(F.col("code").alias("_port"),
                                      F.lit(True).alias("_listed")).distinct())
    checked = arrivals.join(listed, arrivals.i94port == listed._port, "left")
    return checked.withColumn("reason", rejection_reason(F.col("_listed"))).drop("_port",
                                                                                  "_listed")


def split_valid(arrivals: DataFrame, ports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, rejected rows as cicid, source_file, reason)."""
    checked = with_rejection_reason(arrivals, ports)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select("cicid", "source_file", "reason")
    return good, bad


def table_check(df: DataFrame, table_name: str) -> DataFrame:
    """One report row for a stored table: its name, row count and whether it has rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        (F.col("row_count") > 0).alias("passed"))
