"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage under it, so that a lost executor never
    takes state with it. The setting belongs to the cluster; this function only reads it. A
    session on one machine may leave it out and then uses the SQL warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_noema"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/noema/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to.

    The session's own setting when there is one; otherwise a folder under the shared
    folder of ``shared_dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{shared_dir(spark)}/checkpoints")
        current = sc.getCheckpointDir()
    return current


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, or one round of
    an iterative job feeds the next, so it is computed once and survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """``pin`` for results that may be as large as the graph: written to the shared folder in compressed columns."""
    path = run_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
