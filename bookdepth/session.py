"""Where jobs keep the tables they write between steps.

Saved states and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), never on a machine-local disk, so they
survive the loss of any executor. Each run takes a fresh, uniquely named
subfolder and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
