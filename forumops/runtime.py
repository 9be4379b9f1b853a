"""Where jobs keep the intermediate files they must write (stored sketches, bucketed copies,
stream checkpoints).

The location comes from the session's ``spark.checkpoint.dir`` setting, which on a cluster
names a folder every executor can reach. Without that setting a folder below the session's
warehouse (``spark.sql.warehouse.dir``) is used, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, else a folder below
    the warehouse."""
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle partition count when they are not known."""
    sc = _context(spark)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, sc.defaultParallelism) if sc is not None else shuffle


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a plan reads one intermediate result twice and that result must be the same
    both times (for example ids from ``monotonically_increasing_id``).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared Parquet table and read it back.

    Like ``materialize``, for larger intermediate results: the files are compressed, and later
    steps read only the columns they need.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog table name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
