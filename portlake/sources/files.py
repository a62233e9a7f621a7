"""Readers and writers for text files and the warehouse store.

* Plain text is read as numbered lines.  Large files are read by many tasks; how
  many lines each part of a file has tells where its numbers start.
* Delimited text keeps every value: quotes, backslashes and line breaks within a
  text, blanks at either end, and empty text apart from NULL.
* Warehouse tables are Parquet, replaced on each write; partitioned tables
  replace only the partitions being written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.functions.columns import nan_to_null

#: Quotes are doubled within a quoted text, and nothing else is special there.
_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_lines(lines: DataFrame, path: str) -> None:
    """Store the only column of ``lines`` as text, each value followed by a line feed.

    The rows' order is kept over the files of ``path``, taken by name.
    """
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text at ``path`` as (line_no, line), numbered from 1 without gaps.

    Several files count as one text, in the order of their names.  A carriage return
    before the line feed is not part of the line; blank lines are rows with empty text.
    """
    part = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *part, F.monotonically_increasing_id().alias("id"))
    # One row per part of a file, so these can be broadcast: some 200 bytes for every 128 MB of text.
    parts = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    return lines.join(F.broadcast(parts), ["file", "start"]).select(
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"))


def write_csv(table: DataFrame, path: str, sep: str = ",", headers: list[str] | None = None) -> None:
    """Store ``table`` as delimited text with a header line in every file of ``path``.

    ``headers`` names the columns in the text, if not by their own names.  Texts are
    quoted, NULL is left empty, and so is NaN.
    """
    doubles = {name for name, kind in table.dtypes if kind == "double"}
    clean = table.select(*[nan_to_null(f"`{c}`").alias(c) if c in doubles else F.col(f"`{c}`") for c in table.columns])
    (clean.toDF(*(headers or table.columns)).write.mode("overwrite")
     .options(**_CSV, sep=sep, nullValue="", emptyValue='""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             headers: list[str] | None = None) -> DataFrame:
    """Delimited text with a header line, as the columns of ``schema``.

    ``headers`` are the names of these columns in the text, which may hold them in any
    order and others besides.  An empty field is NULL, a quoted empty one is empty text.
    Numbers and dates that cannot be read are NULL.  A file is read by one task, as a
    line break within quotes looks like any other; land large texts as several files.
    """
    # Spark returns both kinds of empty field as NULL unless quoted ones are marked.
    empty = f"empty {uuid.uuid4().hex}"
    text = spark.read.options(**_CSV, sep=sep, multiLine=True, nullValue="", emptyValue=empty).csv(path)
    value = {f.name: F.col(f"`{header}`") for f, header in zip(schema, headers or schema.names, strict=True)}
    return text.select(*[
        (F.when(value[f.name] == empty, "").otherwise(value[f.name]) if f.dataType == T.StringType()
         else value[f.name].try_cast(f.dataType)).alias(f.name) for f in schema])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing an earlier copy.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); other partitions stay as they are.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema`` columns come back in declared order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
