"""Stored tables that batches are added to without rewriting what is there.

Every batch has a folder of its own, and from time to time a snapshot merges all
batches so far.  A reader takes the latest snapshot and the batches after it, so
reading does not slow down as batches pile up.

Nothing is changed in place.  A batch that runs again replaces only its own folder,
and a batch or snapshot that was not written to its end is not read.  What a snapshot
has merged is never read again and can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake import schemas
from portlake.functions.columns import revision_of
from portlake.operators import repeats, tables
from portlake.sources.files import write_table

#: Batches between two snapshots.
SNAPSHOT_EVERY = 16


class KeptTable:
    """The table below ``root``.  ``merge`` turns the rows of several batches into the table's."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 snapshot_every: int = SNAPSHOT_EVERY):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        self.snapshot_every = snapshot_every

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.root}/{kind}={batch}"

    def _complete(self, kind: str) -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def next_batch(self) -> int:
        """The number after that of the last batch."""
        return max(self._complete("batch"), default=-1) + 1

    def rows(self, before: int | None = None) -> DataFrame:
        """What the batches, or those before one of them, have added, not yet merged."""
        def earlier(kind: str) -> list[int]:
            return [b for b in self._complete(kind) if before is None or b < before]

        snapshot = max(earlier("snapshot"), default=-1)
        folders = [self._folder("batch", b) for b in earlier("batch") if b > snapshot]
        if snapshot >= 0:
            folders.append(self._folder("snapshot", snapshot))
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is now, or as it was before a batch."""
        return self.merge(self.rows(before))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch; the same batch again replaces them."""
        write_table(rows.select(*self.schema.names), self._folder("batch", batch))
        if (batch + 1) % self.snapshot_every == 0:
            added = self.spark.read.schema(self.schema).parquet(self._folder("batch", batch))
            write_table(self.merge(self.rows(batch).union(added)).select(*self.schema.names), self._folder("snapshot", batch))


def current_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> KeptTable:
    """A table of arrivals with one row per ``cicid``, in its latest delivered version."""
    names = columns or schemas.ARRIVALS.fieldNames()
    schema = T.StructType([schemas.ARRIVALS[n] for n in names])
    return KeptTable(spark, root, schema, lambda rows: tables.latest_of_few(rows, names))


def new_versions(arrivals: DataFrame, table: KeptTable, batch: int) -> DataFrame:
    """The records of ``arrivals`` that the table lacks or has in an earlier version.

    ``new`` is the record and ``old`` the version that it replaces, or NULL.  Rows that
    were loaded before, or come later than their own revision, are not among them.
    Only records with several rows, here or in the table, are shuffled.
    """
    names, stored = table.schema.names, table.rows(batch)
    repeated = repeats.repeated_keys(["cicid"], arrivals, stored)
    alone, others = repeats.split(arrivals, ["cicid"], repeated)
    first = tables.without_nan(alone, names).select("cicid", F.struct(*names).alias("new"))
    new = tables.current_records(others, names).select("cicid", F.struct(*names).alias("new"))
    known = tables.current_records(repeats.split(stored, ["cicid"], repeated)[1], names)
    order = {side: F.struct(revision_of(F.col(side)["source_file"]), F.col(side)["source_file"]) for side in ("new", "old")}
    return (new.join(known.select("cicid", F.struct(*names).alias("old")), "cicid", "left")
            .where(F.col("old").isNull() | (order["new"] > order["old"]))
            .unionByName(first, allowMissingColumns=True))


def upsert_arrivals(arrivals: DataFrame, table: KeptTable, batch: int | None = None) -> None:
    """Bring the records of ``arrivals`` into a table that :func:`current_table` opened."""
    batch = table.next_batch() if batch is None else batch
    table.add(new_versions(arrivals, table, batch).select("new.*"), batch)
