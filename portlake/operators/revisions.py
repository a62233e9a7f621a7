"""What changed between the delivered versions of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake import schemas
from portlake.functions.columns import revision_of
from portlake.sources.raw import nan_as_null


def revision_change_log(arrivals: DataFrame) -> DataFrame:
    """One row per column that a version of a record changed, with old and new value.

    The versions of a record are ordered by revision, then by file name, and each is
    compared with the one before it.  All columns are compared in one pass, after one
    shuffle by record.  Repeated rows are neighbours that do not differ.
    """
    compared = [f for f in schemas.ARRIVALS if f.name not in ("cicid", "source_file")]
    versions = Window.partitionBy("cicid").orderBy(revision_of("source_file"), "source_file")
    row = nan_as_null(arrivals).select("cicid", "source_file", F.struct(*[f.name for f in compared]).alias("new"))
    paired = row.withColumn("old", F.lag("new").over(versions)).where("old is not null and not (old <=> new)")

    def change(field: schemas.T.StructField):
        old, new, name = F.col("old")[field.name], F.col("new")[field.name], F.lit(field.name).alias("column_name")
        text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
        values = (text, text, old, new) if field.name in schemas.ARRIVAL_NUMERIC_COLUMNS else (old, new, number, number)
        labels = ("old_text", "new_text", "old_number", "new_number")
        return F.when(~old.eqNullSafe(new), F.struct(name, *[v.alias(n) for v, n in zip(values, labels)]))

    changes = F.explode(F.array_compact(F.array(*map(change, compared)))).alias("change")
    return paired.select("cicid", "source_file", changes).select("cicid", "source_file", "change.*")
