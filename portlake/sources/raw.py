"""Readers of the raw inputs, each with its declared schema.

``root`` is a folder holding ``arrivals.parquet``, ``label_lines.parquet``,
``city_temperatures.parquet``, ``city_demographics.parquet`` and
``airport_codes.parquet``, which is how the loading jobs receive the monthly
arrival files, the label text and the other files once landed as Parquet.
Readers for their text formats are in :mod:`portlake.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake import schemas
from portlake.functions.columns import nan_to_null


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records exactly as delivered (NaN kept)."""
    return spark.read.schema(schemas.ARRIVALS).parquet(table_path(root, "arrivals"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column, keeping order and names."""
    return df.select(*[
        nan_to_null(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in df.schema.fields
    ])


def scan_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records with missing numerics as NULL and nothing else changed."""
    return nan_as_null(read_arrivals(spark, root))


def read_label_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.LABEL_LINES).parquet(table_path(root, "label_lines"))


def read_city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CITY_TEMPERATURES).parquet(
        table_path(root, "city_temperatures"))


def read_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CITY_DEMOGRAPHICS).parquet(
        table_path(root, "city_demographics"))


def read_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.AIRPORT_CODES).parquet(table_path(root, "airport_codes"))
