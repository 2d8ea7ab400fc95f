"""Keyed streaming state kept as a table of per-batch updates.

Streaming aggregations cannot count distinct values exactly, and Spark allows
one streaming aggregation per query. The streams here therefore aggregate to a
fine key (for example account, month and transaction) in update mode and write
each micro-batch's updated rows with ``foreachBatch`` into ``<sink>/batch_id=N``.
A re-run of a batch after a failure overwrites the same folder, so the sink is
idempotent; the checkpoint records progress, so a restarted query resumes where
it stopped. Readers take, per key, the row of the highest batch id and fold those
rows into the final report with an ordinary batch aggregate.

No watermark is set: late rows of old periods must still update them, so state
is kept for every key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.session import checkpoint_root


def stream_locations(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (sink, checkpoint) pair under the session's shared checkpoint folder."""
    base = f"{checkpoint_root(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/state", f"{base}/checkpoint"


def start_keyed_updates(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = "10 seconds") -> StreamingQuery:
    """Start writing an update-mode aggregate's changed rows to ``sink`` per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_state(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if os.path.isfile(path):
        # A table stored as one file: watch it through a glob that matches only
        # that file, so partition discovery starts from its folder.
        path = path[:-1] + "[" + path[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
