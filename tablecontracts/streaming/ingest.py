"""Take landed raw files exactly once, as announcements arrive.

The landing manifest (one row per announcement) is read as a file stream.
Each micro-batch picks the announced files whose download is complete and
that the log of taken files lacks.  It writes their lines to the raw store, in
partitions named by the batch id and the file, and then logs the files.  The
stream's checkpoint records which manifest files were consumed; a batch replayed
after a stop overwrites its own partitions with the same lines, so nothing is
taken twice or lost.  An incomplete file is left for a later announcement.

A batch reads the log, a row per file, and the lines of its own files: where
these are stored by file, no other file's lines are read.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.sources.rawcsv import complete_files
from tablecontracts.sources.sinks import path_exists

BATCH_COL = "batch_id"


def taken_before(spark: SparkSession, log: str, batch_id: int) -> DataFrame | None:
    """The files that earlier batches have logged."""
    if not path_exists(spark, log):
        return None
    # With a schema, a log that has only seen empty batches reads as an empty table.
    return (spark.read.schema(f"file_name string, {BATCH_COL} bigint").parquet(log)
            .where(F.col(BATCH_COL) < batch_id).select("file_name").distinct())


def new_complete_files(announcements: DataFrame, manifest_dir: str, log: str, batch_id: int) -> DataFrame:
    """Complete files of this batch that no earlier batch took, with their earliest landing.

    A file may first have been announced incomplete, in an earlier batch, so
    its landing time is taken from all announcements.
    """
    spark = announcements.sparkSession
    manifest = spark.read.schema(announcements.schema).parquet(manifest_dir)
    earliest = manifest.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    files = complete_files(announcements).drop("landed_at").join(earliest, "file_name")
    seen = taken_before(spark, log, batch_id)
    files = files if seen is None else files.join(seen, "file_name", "left_anti")
    # One row for each file of the batch; what follows starts from these rows.
    return spark.createDataFrame(files.select("file_name", "landed_at").collect(), "file_name string, landed_at timestamp")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the batch's files; the scan skips all other files' partitions or row groups."""
    names = [r.file_name for r in files.select("file_name").collect()]
    return lines.where(F.col("file_name").isin(names))


def log_taken(files: DataFrame, log: str, batch_id: int) -> None:
    """Record the files of a batch, once everything else of it is written."""
    write_batch(files.select("file_name", F.lit(batch_id).alias(BATCH_COL)).coalesce(1), log)


def write_batch(df: DataFrame, store: str, *within: str) -> None:
    """Replace exactly this batch's partition, keeping every other batch."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL, *within).parquet(store))


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of a folder as a stream.

    Every batch has fixed costs, and a large table lands as many part files, so
    a batch takes all files that are new unless ``files_per_batch`` is given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_manifest_stream(spark: SparkSession, manifest_dir: str, manifest_schema,
                        checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process every announcement not yet processed, then stop."""
    q = (file_stream(spark, manifest_dir, manifest_schema).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_new_files(spark: SparkSession, manifest_dir: str, manifest_schema, lines: DataFrame,
                     store: str, checkpoint: str) -> None:
    """Append the lines of newly complete files to the raw store."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_complete_files(batch, manifest_dir, f"{store}/taken", batch_id)
        taken = lines_of(lines, new).join(F.broadcast(new), "file_name").select(
            "file_name", "line_no", "line", "landed_at", F.lit(batch_id).alias(BATCH_COL))
        write_batch(taken, f"{store}/lines", "file_name")
        log_taken(new, f"{store}/taken", batch_id)

    run_manifest_stream(spark, manifest_dir, manifest_schema, checkpoint, handle)


STORE_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/lines"):
        return spark.createDataFrame([], STORE_SCHEMA)
    found = spark.read.schema(f"{STORE_SCHEMA}, {BATCH_COL} bigint").parquet(f"{store}/lines")
    return found.select("file_name", "line_no", "line", "landed_at")
