"""Writing tables: replace, append, counted writes, key-clustered layout and
a chunked load that resumes after a stop.

Targets are folders of Parquet files (or catalog tables for the clustered
layout); JDBC targets live in :mod:`tablecontracts.sources.jdbc`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col
from tablecontracts.operators.reports import normalize_names


def replace_table(df: DataFrame, path: str) -> None:
    """Drop the old content and schema and write ``df`` in their place."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows without deduplicating or updating anything."""
    df.write.mode("append").parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write and return the number of rows written, counted during the write."""
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def bucket_count(spark: SparkSession, buckets: int | None = None) -> int:
    """``buckets`` if given, else the session's shuffle partition count.

    Bucketed reads run one task per bucket, so the count has to grow with
    the table; the shuffle partition count is the parallelism the cluster
    is already tuned for.
    """
    return int(buckets) if buckets else int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_key_clustered(df: DataFrame, table: str, key: str, buckets: int | None,
                        path: str) -> DataFrame:
    """Store ``df`` bucketed and sorted by ``key`` as a catalog table at ``path``.

    Rows with equal keys share a bucket and are sorted within each file, so
    a lookup reads one bucket and grouping or joining on the key (with the
    same bucket count) needs no shuffle.  Null keys land in one bucket
    together.  A bucket's rows are gathered before the write, so it is one
    file; adaptive execution splits a bucket that a common key makes large
    over several tasks and files.  ``buckets`` defaults to
    :func:`bucket_count`.
    """
    n = bucket_count(df.sparkSession, buckets)
    (df.hint("rebalance", n, col(key)).write.mode("overwrite").bucketBy(n, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def replace_key_clustered(df: DataFrame, table: str, key: str, buckets: int | None, path: str) -> int:
    """Put ``df`` in the place of a standing catalog table and return the rows written.

    The new rows are written in full under ``path``, a fresh folder, before
    the name moves to them, so a load that fails leaves the old table as it
    was.  Layout as in :func:`write_key_clustered`.  Files of an earlier load
    stay in that load's own folder.
    """
    spark = df.sparkSession
    obs = Observation("rows_loaded")
    fresh = f"{table}_{uuid.uuid4().hex[:10]}"
    write_key_clustered(df.observe(obs, F.count(F.lit(1)).alias("rows")), fresh, key, buckets, path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return int(obs.get["rows"])


def to_loaded_form(records: DataFrame, key: str = "Rndrng_NPI",
                   drop: tuple[str, ...] = ("src_file", "landed_at")) -> DataFrame:
    """Provider rows as the loaded table spells them: normalized names,
    lineage columns dropped and the key as decimal text."""
    kept = records.drop(*drop).withColumn(key, col(key).cast("string"))
    return normalize_names(kept)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the cluster's file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def chunked_load(df: DataFrame, target: str, state_dir: str, chunks: int = 16,
                 max_chunks: int | None = None) -> int:
    """Load ``df`` into ``target`` chunk by chunk, committing each chunk.

    Rows are assigned to chunks by a hash of their whole content, which is
    the same on every run, and staged once, partitioned by chunk, so each
    chunk's write reads only its own slice.  A chunk is written into its own
    partition of the target and then marked committed; a rerun skips
    committed chunks and rewrites (replaces) a chunk whose marker is missing,
    so no chunk is lost or written twice.  ``max_chunks`` stops the run after
    that many commits.  Returns the rows written by this run.
    """
    spark = df.sparkSession
    staged = f"{state_dir}/staged"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        chunk = F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.lit(chunks))
        df.withColumn("chunk", chunk).write.mode("overwrite").partitionBy("chunk").parquet(staged)
    written, done = 0, 0
    for i in range(chunks):
        marker = f"{state_dir}/committed/chunk={i}"
        if path_exists(spark, marker):
            continue
        if max_chunks is not None and done >= max_chunks:
            break
        part = spark.read.parquet(staged).where(F.col("chunk") == i)
        n = write_counted(part.drop("chunk"), f"{target}/chunk={i}", mode="overwrite")
        write_text(spark, marker, json.dumps({"chunk": i, "rows": n}))
        written += n
        done += 1
    return written


def read_chunked(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("chunk")
