"""Linking arrival records that share an admission or INS number.

Every record is linked to the smallest record id that carries the same
identifier, which needs one row per (record, identifier) however many records
share it.  The groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.operators.components import connected_components


def link_records(records: DataFrame) -> DataFrame:
    """Connected components of records linked by a shared non-NULL ``admnum``
    or ``insnum``: one row per distinct ``cicid`` with ``group_id`` (smallest
    cicid in its component) and ``group_size`` (distinct cicids in it)."""
    keyed = (records.select(
        "cicid",
        F.explode(F.array(
            F.when(F.col("admnum").isNotNull() & ~F.isnan("admnum"),
                   F.concat(F.lit("a:"), F.col("admnum").cast("string"))),
            F.when(F.col("insnum").isNotNull(), F.concat(F.lit("i:"), F.col("insnum")))))
        .alias("key"))
        .where(F.col("key").isNotNull()).distinct())
    first = keyed.groupBy("key").agg(F.min("cicid").alias("first"))
    groups = connected_components(keyed.join(first, "key").select("cicid", "first"))
    labels = (records.select("cicid").distinct()
              .join(groups.withColumnRenamed("node", "cicid"), "cicid", "left")
              .select("cicid", F.coalesce("component", "cicid").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("cicid", "group_id", "group_size")
