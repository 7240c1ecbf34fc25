"""Where jobs keep intermediate and output tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it must be reachable from every executor (HDFS, object storage), and a
cluster session without one is refused. Only a local-mode session without
one gets a fresh folder under the local temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local one only if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose no SparkContext; there the
        # folder must come from the session configuration.
        sc = None
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="casegrid-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written once to the session's checkpoint folder, without their lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_dir(spark)}/casegrid/{purpose}/{uuid.uuid4().hex}"
