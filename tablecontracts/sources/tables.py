"""Named tables stored as Parquet under one folder, and the job's work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs never fall back to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs that write keep their tables and progress there")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tablecontracts/{job}-{uuid.uuid4().hex[:12]}"
