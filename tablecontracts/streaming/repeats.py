"""Flag rows whose NPI already arrived in an earlier-landed file.

The stream's state is an append-only log of first sightings: each NPI is
recorded once, in the batch that first saw it, with its earliest (landing
time, file).  Each micro-batch takes the batch's own first sightings
(combined per partition, so a hot NPI costs one row per partition), joins
them with the earlier log, records the NPIs that are new, and flags the
batch's rows that landed strictly after their NPI's first sighting.  Both
outputs are written per batch id, so a replayed batch replaces its own
entries and a restart neither repeats nor skips a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import col, is_present
from tablecontracts.functions.salting import SALT, for_each_salt, with_salt
from tablecontracts.sources.sinks import path_exists
from tablecontracts.streaming.ingest import BATCH_COL, file_stream, write_batch


def _seen_schema(key_type: T.DataType) -> str:
    return f"npi {key_type.simpleString()}, first_landed_at timestamp, first_file string"


def run_repeat_flags(spark: SparkSession, source_dir: str, schema, key: str, file_col: str,
                     time_col: str, seen_log: str, flagged: str, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Flag the repeats in every new source file; all that has landed is one batch unless ``files_per_batch`` is given."""
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    dtype = schema[key].dataType

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The salt comes from whole rows: of a common NPI, key, file and time alone are the same on all.
        rows = with_salt(batch.where(is_present(col(key), dtype))).select(
            SALT, col(key).alias("npi"), col(file_col).alias("src_file"), col(time_col).alias("landed_at")).persist()
        mine = rows.groupBy("npi").agg(F.min(F.struct("landed_at", "src_file")).alias("b"), F.max("landed_at").alias("last"))
        if path_exists(spark, seen_log):
            prior = (spark.read.schema(f"{_seen_schema(dtype)}, {BATCH_COL} bigint").parquet(seen_log).where(F.col(BATCH_COL) < batch_id)
                     .select("npi", F.struct(F.col("first_landed_at").alias("landed_at"),
                                             F.col("first_file").alias("src_file")).alias("p")))
            # The log grows with every new NPI and takes many times its size on disk in memory, so it is never broadcast.
            both = mine.join(prior.hint("merge"), "npi", "left")
        else:
            both = mine.withColumn("p", F.lit(None).cast(
                "struct<landed_at:timestamp,src_file:string>"))
        first = both.select(
            "npi", "last", F.when(F.col("p").isNull() | (F.col("b") < F.col("p")), F.col("b"))
            .otherwise(F.col("p")).alias("f"), F.col("p").isNull().alias("is_new"))
        new = first.where("is_new").select(
            "npi", F.col("f").getField("landed_at").alias("first_landed_at"),
            F.col("f").getField("src_file").alias("first_file"), F.lit(batch_id).alias(BATCH_COL))
        write_batch(new, seen_log)
        # A common NPI's rows are spread over many tasks by the salt; most NPIs have no later row and are left out.
        repeated = first.where(F.col("last") > F.col("f").getField("landed_at")).select("npi", "f")
        hits = rows.join(for_each_salt(repeated, SALT), ["npi", SALT]).where(
            F.col("landed_at") > F.col("f").getField("landed_at"))
        out = hits.select("npi", "src_file", "landed_at",
                          F.col("f").getField("src_file").alias("first_file"),
                          F.col("f").getField("landed_at").alias("first_landed_at"),
                          F.lit(batch_id).alias(BATCH_COL))
        write_batch(out, flagged)
        rows.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


FLAGGED_SCHEMA = ("npi bigint, src_file string, landed_at timestamp, first_file string, "
                  "first_landed_at timestamp")


def read_flagged(spark: SparkSession, flagged: str) -> DataFrame:
    if not path_exists(spark, flagged):
        return spark.createDataFrame([], FLAGGED_SCHEMA)
    return spark.read.schema(f"{FLAGGED_SCHEMA}, {BATCH_COL} bigint").parquet(flagged).drop(BATCH_COL)
