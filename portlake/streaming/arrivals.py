"""Structured Streaming jobs over arrival files as they land.

Arrival files land in one folder (Parquet, with the declared arrivals schema,
optionally laid out as ``source_file=NAME`` sub-folders).  Every job reads that
folder as a file stream and keeps its progress in a checkpoint folder, so a
restart continues rather than repeats:

* file progress is the file source's own log, so a file is read exactly once;
* sinks are either Spark's file sink (exactly-once) or ``foreachBatch`` writes
  into a folder named by the batch id, replaced when a batch is replayed, so a
  replay after a failure overwrites instead of appending twice.

A file may land however late: no row is dropped for its age.  A revised record
(same ``cicid``, a later ``_rN`` file) replaces the stored one.  The counts are stored
apart from the records: each batch looks up the versions that it replaces, takes
them out of the counts and adds the new ones, so reading counts reads no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from portlake import schemas
from portlake.functions.columns import revision_of, sas_date
from portlake.kept_tables import KeptTable, current_table, new_versions, upsert_arrivals
from portlake.operators import quality, tables
from portlake.sources.files import write_table

_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrival_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1,
                   bytes_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw arrival rows, oldest files first.

    A batch takes ``files_per_trigger`` files, or instead as many as have
    ``bytes_per_trigger``.  With None for both it takes all that have landed.  That suits
    large deliveries and many small parts: every batch takes some seconds however little
    it holds, and looks through the records stored before it.
    """
    stream = spark.readStream.schema(schemas.ARRIVALS).option("latestFirst", False)
    if bytes_per_trigger is not None:
        stream = stream.option("maxBytesPerTrigger", bytes_per_trigger)
    elif files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing).select(*schemas.ARRIVALS.fieldNames())


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each row once: rows equal in (cicid, source_file) are copies, so that pair
    identifies a row.  The pairs seen stay in disk-backed state for good, as a
    copy can come at any time."""
    conf = stream.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", _DISK_STATE)
    # Counting the pairs would look each one up once more before it is stored.
    conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", False)
    return stream.dropDuplicates(["cicid", "source_file"])


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _batch_row_id(batch_id: int) -> Column:
    """A number that no row of any batch shares: 21 bits of batch, 16 of task, 26 of row."""
    row = F.monotonically_increasing_id()
    return (F.lit(batch_id).cast("long") * (1 << 42) + F.shiftright(row, 33) * (1 << 26) + row.bitwiseAND((1 << 33) - 1))


# --- removing repeated rows -----------------------------------------------------------

def start_dedup(stream: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Write each distinct (cicid, source_file) once to ``out_path`` (file sink)."""
    rows = distinct_rows(stream).select("cicid", "source_file")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- validation while files land ---------------------------------------------------

def start_quarantine(stream: DataFrame, ports: DataFrame, fact_root: str, quarantine_root: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each distinct row as it lands: rejected rows (cicid, source_file,
    reason) go to the quarantine table, the others become fact rows.

    ``ports`` is the fixed port code list, broadcast into every batch.  Both
    tables get one folder per batch id, replaced if the batch is replayed.
    """
    rows = distinct_rows(stream)

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = quality.with_rejection_reason(batch, ports).persist()
        try:
            bad = checked.where(F.col("reason").isNotNull()).select("cicid", "source_file",
                                                                    "reason")
            good = checked.where(F.col("reason").isNull()).drop("reason")
            write_table(bad, _batch_path(quarantine_root, batch_id))
            write_table(good.select(_batch_row_id(batch_id).alias("immigration_id"), *tables.fact_columns()),
                        _batch_path(fact_root, batch_id))
        finally:
            checked.unpersist()

    writer = rows.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


QUARANTINE_SCHEMA = T.StructType([T.StructField("cicid", T.DoubleType()),
                                  T.StructField("source_file", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root).select(
        "cicid", "source_file", "reason")


# --- counts that follow revisions -----------------------------------------------------

#: What the running counts need to know of a record.
COUNTED_COLUMNS = ["cicid", "i94port", "arrdate", "i94addr", "source_file"]
_COUNTS = T.StructType([T.StructField("state_code", T.StringType()), T.StructField("port_code", T.StringType()),
                        T.StructField("arrival_date", T.DateType()), T.StructField("arrivals", T.LongType())])


def _counts_table(spark: SparkSession, root: str) -> KeptTable:
    """Arrivals per state, port and day; a batch adds positive and negative changes."""
    def summed(changes: DataFrame) -> DataFrame:
        return (changes.groupBy("state_code", "port_code", "arrival_date").agg(F.sum("arrivals").alias("arrivals"))
                .where("arrivals <> 0"))

    return KeptTable(spark, f"{root}/counts", _COUNTS, summed)


def _count_changes(versions: DataFrame) -> DataFrame:
    """One arrival more for every new version, and one less for the version it replaces."""
    def counted(side: str, change: int) -> DataFrame:
        records = versions.where(F.col(side).isNotNull()).select(f"{side}.*")
        return records.select(F.col("i94addr").alias("state_code"), F.col("i94port").alias("port_code"),
                              sas_date("arrdate").alias("arrival_date"), F.lit(change).cast("long").alias("arrivals"))

    return counted("new", 1).union(counted("old", -1))


def start_counts(stream: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep what :func:`port_daily_counts` and :func:`state_running_totals` read up to date."""
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records, counts = current_table(spark, f"{root}/records", COUNTED_COLUMNS), _counts_table(spark, root)
        versions = new_versions(batch, records, batch_id).persist()
        try:
            counts.add(counts.merge(_count_changes(versions)), batch_id)
            records.add(versions.select("new.*"), batch_id)
        finally:
            versions.unpersist()

    # A batch comes with all columns of its stream, whatever is then used of it.
    rows = stream.select(*COUNTED_COLUMNS)
    writer = rows.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def port_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and day over the records that have landed."""
    return (_counts_table(spark, root).read().groupBy("port_code", "arrival_date")
            .agg(F.sum("arrivals").alias("arrivals")))


def state_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per state of address: arrivals, distinct non-null ports, latest arrival."""
    return (_counts_table(spark, root).read().groupBy("state_code")
            .agg(F.sum("arrivals").alias("arrivals"), F.countDistinct("port_code").alias("ports"),
                 F.max("arrival_date").alias("last_arrival")))


# --- ingesting files into the current-records table ---------------------------------

_DELIVERED = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("cicid", T.DoubleType()),
                           T.StructField("rows", T.LongType())])


def _delivered_table(spark: SparkSession, root: str) -> KeptTable:
    """How often each file has delivered each record."""
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source_file", "cicid").agg(F.sum("rows").alias("rows"))

    return KeptTable(spark, root, _DELIVERED, summed)


def start_file_ingest(stream: DataFrame, current_root: str, log_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Ingest landing files exactly once: log their rows and upsert their records."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        delivered = _delivered_table(batch.sparkSession, log_root)
        delivered.add(delivered.merge(batch.select("source_file", "cicid", F.lit(1).cast("long").alias("rows"))), batch_id)
        upsert_arrivals(batch, current_table(batch.sparkSession, current_root), batch_id)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, current_root: str) -> DataFrame:
    """The current records that :func:`start_file_ingest` keeps, with the revision of each."""
    return current_table(spark, current_root).read().withColumn("revision", revision_of("source_file"))


def ingest_log(spark: SparkSession, log_root: str) -> DataFrame:
    """Rows and distinct rows of each delivered file, in however many parts it landed."""
    return (_delivered_table(spark, log_root).read().groupBy("source_file")
            .agg(F.sum("rows").alias("rows"), F.count("*").alias("distinct_rows")))
