"""Feed ingestion on a stream of arriving snapshots.

Each new snapshot is decoded, its vehicle entities with a position become keyed
JSON messages, and every micro-batch is published once: to Kafka when options
are given, else to a folder partitioned by batch id, which a replayed batch
overwrites. Progress is checkpointed, so a restart resumes without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.sources import feed
from zoneflow.sources.messages import TOPIC


def message_stream(snapshots: DataFrame) -> DataFrame:
    """Keyed position messages from a (streaming) snapshot frame."""
    return feed.position_messages(feed.flatten_vehicle_entities(feed.decode_snapshots(snapshots)))


def publish_batch(out_dir: str | None = None, kafka_options: dict[str, str] | None = None):
    """A ``foreachBatch`` function publishing one micro-batch of messages."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        if kafka_options:
            (batch.select("key", "value").write.format("kafka").option("topic", TOPIC)
             .options(**kafka_options).save())
            return
        (batch.withColumn("batch", F.lit(f"{batch_id:012d}")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_dir))

    return publish


def start_ingest_stream(snapshots: DataFrame, checkpoint: str, out_dir: str | None = None,
                        kafka_options: dict[str, str] | None = None, trigger: dict | None = None):
    """Start the streaming ingestion job."""
    return (message_stream(snapshots).writeStream
            .foreachBatch(publish_batch(out_dir, kafka_options))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())
