"""A random order of any number of rows, and training shards cut from it.

Rows are shuffled in two passes.  The first scatters them by a seeded hash into
buckets that fit in a task's memory.  The second puts each bucket into random order
by a Fisher-Yates shuffle and writes it.  As every row is as likely to be in any
bucket and at any place in it, the buckets one after another are a random order of
all rows.  A shard is a stretch of that order, so the same files serve any number of
shards, and a shard is found in few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portlake.llm.batches import ROWS
from portlake.storage import ship_package

#: Text and binary values of a bucket; a task holds it about three times.
BUCKET_BYTES = 64 << 20


def _count_buckets(rows: DataFrame, bucket_bytes: int) -> int:
    """Enough buckets for the rows' bytes, and at least one for each shuffle task."""
    sizes = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in rows.dtypes if kind in ("string", "binary")]
    size = reduce(add, sizes, F.lit(8 * len(rows.columns))).cast("long")
    total = rows.agg(F.sum(size)).first()[0] or 0
    return max(-(-total // bucket_bytes), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def write_shuffled(rows: DataFrame, path: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Stores ``rows`` in random order in the new folder ``path``, one file per bucket.

    A row is scattered by its place in the input, not by its content, so many equal
    rows spread like any others.  The same files and ``seed`` give the same order, also
    when a lost task runs again; ``rows`` should therefore be a stored table.
    """
    ship_package(rows.sparkSession)
    buckets = _count_buckets(rows, bucket_bytes)

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches([b for b in batches if b.num_rows] or [empty])
        # Rows arrive in any order.  Sorted by their place, they are shuffled alike each time.
        order = np.argsort(bucket["place"].to_numpy())
        number = bucket["bucket"][0].as_py() if len(order) else 0
        np.random.default_rng([seed, number]).shuffle(order)  # numpy's shuffle is Fisher-Yates
        for at in range(0, len(order), ROWS):
            part = bucket.take(order[at:at + ROWS]).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["bucket"], pa.array(np.arange(at, at + part.num_rows))], names=["row", "bucket", "position"])

    empty = pa.RecordBatch.from_pydict({"row": [], "place": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64())})
    placed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    scattered = placed.withColumn("bucket", F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets)))
    schema = scattered.select("row", "bucket", F.col("place").alias("position")).schema
    (scattered.repartitionById(buckets, F.col("bucket").cast("int"))
     .mapInArrow(shuffled, schema).write.parquet(path))


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """The rows that :func:`write_shuffled` stored in ``path``, with ``shard`` and ``slot``.

    Shards are numbered from 0 and differ by one row at most.  ``slot`` is the row's
    place in its shard, from 0 without gaps.  No row is lost, whatever it holds; an
    empty table gives none.  Columns of the rows named shard or slot are replaced.
    """
    stored = spark.read.parquet(path)
    # One row per bucket, so these can be broadcast: 24 bytes for every BUCKET_BYTES of the table.
    sizes = stored.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
                           F.sum("rows").over(Window.partitionBy()).alias("total"))
    ordered = stored.join(F.broadcast(offsets), "bucket").withColumn("at", F.col("offset") + F.col("position"))
    shard = F.expr(f"((at + 1) * {shards} - 1) div total")
    slot = F.expr(f"at - shard * total div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", slot)
            .select("row", F.struct(F.col("shard").cast("int").alias("shard"), "slot").alias("place"))
            .select(*[f"row.`{name}`" for name in stored.schema["row"].dataType.names if name.lower() not in ("shard", "slot")],
                    "place.shard", "place.slot"))
