"""Where jobs read their input tables and keep their own files.

Input tables are Parquet datasets named ``<name>.parquet`` under a data
folder the caller passes in. Files a job writes for itself (checkpoints,
rewritten tables, stream state) live under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, so that every executor sees them and they
survive the loss of any one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Partitions that the rows of one input split are dealt to by :func:`dealt_by_key`.
PARTITIONS_PER_SPLIT = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is taken from the running context or from ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh private folder, since
    a machine-local folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tripframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tripframe/{kind}/{uuid.uuid4().hex}"


def dealt_by_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with all rows of a ``key`` in one partition, for steps that group wide
    rows by it and then need no further shuffle.

    Grouping wide rows sorts them, and without this it sorts every input split whole
    before the shuffle as well, although few rows share a key. There are several
    partitions for each input split, so that one stays small whatever the table's size.
    """
    wanted = PARTITIONS_PER_SPLIT * rows.rdd.getNumPartitions()
    if wanted > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(wanted, key)
    return rows.repartition(key)


def materialize(
    df: DataFrame, kind: str = "materialized", compression: str | None = None
) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared
    checkpoint folder and read it back, cutting its lineage: later actions
    read exactly the same rows, and a lost executor costs a re-read, not a
    recomputation. Unlike an RDD checkpoint, the rows are computed only once."""
    spark = df.sparkSession
    folder = fresh_location(spark, kind)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)
