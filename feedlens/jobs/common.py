"""Where jobs write their outputs, and helpers shared by the job modules.

Jobs write to a shared folder that every executor can reach. The folder is the
one the cluster names in `spark.checkpoint.dir` (or the context's checkpoint
directory); each job writes under `<root>/feedlens/<job>/<input tag>`, where the
tag is derived from the input folder, so reruns over the same input replace or
resume their own earlier output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared output folder named by the session's checkpoint setting.

    On a cluster the setting is required. A single-machine (`local`) session
    without one gets a fresh private folder, registered as its checkpoint
    directory so `checkpoint()` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedlens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their outputs under it"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of `job` for the input folder `source`."""
    location = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/feedlens/{job}/{tag}"


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` (replacing it) and return the written table.

    Later steps read the stored rows instead of recomputing the plan, which also
    cuts the lineage a lost executor would otherwise have to replay.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
