"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or stage results write below the folder named by the
cluster's ``spark.checkpoint.dir`` setting, which must be shared storage
that every executor and the driver can reach. Nothing here invents a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running this job"
        )
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/reelhouse/{name}-{uuid.uuid4().hex[:12]}"
