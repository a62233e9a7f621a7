"""Where jobs keep the tables they write.

Stored tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder must be reachable by every executor
(HDFS, object storage, a shared mount).  Only when the setting is absent and
Spark runs in local mode does a job pick a private folder of its own, so
single-machine runs and tests work without configuration.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_MADE: set[str] = set()

#: Bytes of rows that a Python worker is handed at once.  Both sides hold several copies
#: of them, for every task that runs, so Spark's own 64 MB can add up to gigabytes.
WORKER_BYTES = 4 << 20
_WORKER_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session, set up on first use."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="portlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/portlake/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def stored(table: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``table`` written to a fresh folder and read back, and that folder.

    This ends the lineage: a lost executor rereads files, and the planner sees
    the size of the files rather than an estimate over all earlier steps.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Removes a folder that :func:`fresh_dir` named in this process."""
    if path not in _MADE:
        raise ValueError(f"not a folder of this run: {path}")
    _MADE.discard(path)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable by the Python workers of every executor.

    Functions then travel with the job by value, so nothing has to be installed
    or copied to the executors.  Workers get rows in small portions, unless the
    session sets a size of its own.
    """
    if spark.conf.get(_WORKER_LIMIT, None) is None:
        spark.conf.set(_WORKER_LIMIT, WORKER_BYTES)
    cloudpickle.register_pickle_by_value(sys.modules["portlake"])
