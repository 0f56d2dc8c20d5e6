"""Structured Streaming jobs over arrival files landing in a folder.

All jobs read the landing folder as a file stream with the declared raw
schema and keep their progress (which files were read) in a checkpoint folder,
so a stopped job resumes where it left off:

* ``start_fact_stream`` cleans each batch as the batch load does, one row per
  record id, and appends the records that the fact does not hold yet. The
  stored fact itself tells which ids are known, so a replayed batch adds
  nothing twice, and loads, merges and streams can share one fact (one writer
  at a time).
* ``start_warehouse_stream`` does the same for the fact of a warehouse that is replaced by
  commits, where readers see whole batches only and a batch opens only files that can hold
  its ids.
* ``start_port_count_stream`` keeps running row counts per port and file
  month in a streaming aggregate and rewrites the (small) stored counts table
  after each batch; a replayed batch rewrites the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.columns import to_int
from starmart.operators.joins import broadcast_if_small
from starmart.plans import commits
from starmart.plans import tables as T
from starmart.plans import warehouse as W
from starmart.plans.merge import stored_fact
from starmart.sources.feeds import ARRIVALS_SCHEMA, table_schema

PORT_COUNTS_SCHEMA = table_schema("admission_port string, arrival_year int, arrival_month int, rows bigint")


def arrival_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw arrival Parquet files as they land, read with the declared schema."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_fact_stream(
    spark: SparkSession,
    landing_dir: str,
    fact_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append newly landed records to the fact at ``fact_path``, each record id once."""
    raw = arrival_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        raw.writeStream.foreachBatch(lambda batch, batch_id: append_new_records(batch, fact_path))
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def start_warehouse_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add newly landed records to the fact of the warehouse under ``root``, each record id once."""

    def add(batch: DataFrame, batch_id: int) -> None:
        commits.append(commits.Warehouse(batch.sparkSession, root), batch)

    raw = arrival_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def new_records(raw: DataFrame, fact_path: str) -> DataFrame:
    """The raw arrivals whose ids the stored fact lacks, as rows of the fact, one per id.

    Only the ids of the stored fact are read, and only those that the batch holds are joined:
    the ids of a small batch are broadcast, so stored ids are not shuffled. All other joins
    are merge joins: Parquet packs ids so well that Spark would take millions of them for a
    small table and gather them on the driver to broadcast them.
    """
    fresh = T.build_arrivals(raw)
    stored = stored_fact(raw.sparkSession, fact_path)
    if stored is not None:
        ids = broadcast_if_small(raw.select(to_int("cicid").alias("batch_id")).distinct().hint("merge"))
        known = stored.select(F.col("record_id").alias("known_id"))
        known = known.join(ids, F.col("known_id").eqNullSafe(F.col("batch_id")), "left_semi")
        fresh = fresh.join(known.hint("merge"), F.col("record_id").eqNullSafe(F.col("known_id")), "left_anti")
    return fresh


def append_new_records(raw: DataFrame, fact_path: str) -> None:
    """Append the raw arrivals whose ids the stored fact lacks; stored files stay as they are."""
    fresh = new_records(raw, fact_path)
    fresh.hint("rebalance", *T.FACT_PARTITIONS).write.mode("append").partitionBy(*T.FACT_PARTITIONS).parquet(fact_path)


def read_streamed_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact that a stream appends to, with declared types."""
    return W.read_table(spark, fact_path, W.IMMIGRATION)


def port_counts(raw: DataFrame) -> DataFrame:
    """Rows per port and file month; every raw row counts."""
    return raw.groupBy(
        F.col("i94port").alias("admission_port"),
        to_int("i94yr").alias("arrival_year"),
        to_int("i94mon").alias("arrival_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def start_port_count_stream(
    spark: SparkSession,
    landing_dir: str,
    counts_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the stored per-port, per-month counts current as files land."""
    counts = port_counts(arrival_file_stream(spark, landing_dir, max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_port_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema(PORT_COUNTS_SCHEMA).parquet(counts_path)
