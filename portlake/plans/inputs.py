"""The shared inputs of the reports, derived once per call from the raw folder.

``root`` holds the four raw inputs (``arrivals``, ``label_lines``,
``city_temperatures``, ``city_demographics``) as Parquet.  Each property
builds a lazy DataFrame; nothing runs until a report is collected or written,
and Catalyst prunes every input down to the columns the report uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from portlake.operators import labels, tables
from portlake.sources import raw


class Inputs:
    """Lazy views of the raw inputs and the tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def arrivals(self) -> DataFrame:
        """Raw arrival records exactly as delivered (NaN kept)."""
        return raw.read_arrivals(self.spark, self.root)

    @cached_property
    def label_lines(self) -> DataFrame:
        return raw.read_label_lines(self.spark, self.root)

    @cached_property
    def temperatures(self) -> DataFrame:
        return raw.read_city_temperatures(self.spark, self.root)

    @cached_property
    def demographics(self) -> DataFrame:
        return raw.read_city_demographics(self.spark, self.root)

    @cached_property
    def airport_codes(self) -> DataFrame:
        return raw.read_airport_codes(self.spark, self.root)

    @cached_property
    def current(self) -> DataFrame:
        """Current records: one row per cicid in its latest revision."""
        return tables.current_records(self.arrivals)

    def current_of(self, *columns: str) -> DataFrame:
        """Current records carrying only ``columns``: the revision is picked on
        (revision, source_file) alone, so the shuffle by ``cicid`` moves just the
        columns a report needs."""
        return tables.current_records(self.arrivals, list(columns))

    @cached_property
    def fact(self) -> DataFrame:
        return tables.fact_immigration(self.arrivals)

    def fact_of(self, *columns: str) -> DataFrame:
        """The fact's rows carrying only ``columns``."""
        return tables.fact_rows(self.arrivals, *columns)

    @cached_property
    def code_lists(self) -> DataFrame:
        return labels.label_code_lists(self.label_lines)

    def dim(self, which: str) -> DataFrame:
        """One code-list dimension: countries, city, mode, state or visa."""
        return tables.dim_code_list(self.label_lines, which)

    @cached_property
    def dim_demographic(self) -> DataFrame:
        return tables.dim_demographic(self.demographics)

    @cached_property
    def dim_temperature(self) -> DataFrame:
        return tables.dim_temperature(self.temperatures)
