"""Keep the current version of every store-day as the feed streams in.

The feed is read as a file stream with the declared schema. Every
micro-batch is upserted into the current table (see
``panelcast.sources.current_table``): only the month partitions a batch
touches are rewritten, and one atomic step switches to them. Progress lives in the checkpoint location, so a
restarted job resumes after the last committed batch; a batch interrupted
after its upsert but before its commit is replayed with the same rows, and
the version merge makes the replay a no-op. Late rows are never dropped:
there is no watermark, because a correction may arrive weeks after its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.current_table import upsert_current
from panelcast.sources.tables import STORE_DAYS_SCHEMA


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STORE_DAYS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, progress_path: str,
                 files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the current input is consumed."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_current(batch.sparkSession, batch, table_path)

    writer = (feed_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(upsert_batch).option("checkpointLocation", progress_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source_dir: str, table_path: str, progress_path: str,
               files_per_batch: int | None = 1) -> None:
    """Consume everything available now, then return."""
    q = start_ingest(spark, source_dir, table_path, progress_path, files_per_batch, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
